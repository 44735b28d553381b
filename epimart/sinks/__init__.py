"""Writers for tables, exports and feed loads."""
