"""Sales and retention reports."""
