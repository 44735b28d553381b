"""Jobs that build the dashboard's serving tables and exports."""
