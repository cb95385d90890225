"""Read-only queries for dashboards, audits and research.

Each report has a DataFrame transformation and a `(spark, data_dir)` entry point that reads a warehouse or its exports.
"""
