"""Column expressions for timestamps, arithmetic, JSON validation and alert decisions."""
