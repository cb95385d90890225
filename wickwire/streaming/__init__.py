"""Structured Streaming jobs whose results are independent of micro-batch boundaries and restarts.

Late data is never dropped, so none of the jobs uses a watermark.
"""
