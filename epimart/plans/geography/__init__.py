"""Jobs that aggregate over map grids and the location hierarchy."""
