"""Jobs that process individual dose records."""
