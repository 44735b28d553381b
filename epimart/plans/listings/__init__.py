"""Small extracts and working tables for ad hoc analysis of the inputs."""
