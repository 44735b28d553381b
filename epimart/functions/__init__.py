"""Column expressions: text parsing, ratios, lists and location codes."""
