"""Column expressions for text, dates, web requests and CSV, plus the per-page HTML parser."""
