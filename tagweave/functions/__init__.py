"""Column expressions: value typing, missing-value defaults, user ids and bitmaps."""
