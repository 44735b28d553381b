"""Jobs that process reported vaccination totals."""
