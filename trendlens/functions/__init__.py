"""Column expressions: durations, UTC times, sliding windows, ratios and raw JSON text."""
