"""Jobs that process case reports."""
