"""Jobs that load the raw feed files into typed tables."""
