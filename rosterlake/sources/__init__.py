"""Data sources and sinks: declared tables, text and CSV files, the web and SQL databases."""
