"""Data quality reports for crawls, selectors, parsing rules and snapshots."""
