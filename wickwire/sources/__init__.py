"""Data sources and sinks: exports, warehouse tables, topics and databases."""
