"""Column expressions shared by the operators (dates, channel codes, rounding, ratios, display text)."""
