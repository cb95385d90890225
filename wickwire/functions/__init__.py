"""Column expressions for timestamps, exact arithmetic, strict JSON, text and markup."""
