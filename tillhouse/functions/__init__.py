"""Column expressions for CSV parsing, strict casts, time arithmetic, calendar attributes and monetary amounts."""
