"""Column expressions and a lightweight HTML page parser."""
