"""Column expressions for parsing, date arithmetic, deterministic random values and business rules."""
