"""Data quality checks for extracts, exports and the warehouse."""
