"""Data quality audits and repairs for the raw feeds."""
