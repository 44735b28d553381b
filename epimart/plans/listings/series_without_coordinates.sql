SELECT * EXCLUDE (lat, long_) FROM case_series
