"""Structured Streaming jobs over landed files: monthly spend upkeep, exact-row dedup, scenario scoring."""
