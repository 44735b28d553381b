"""Jobs that profile and audit the raw feed files."""
