"""Column expressions for JSON values, exact decimal amounts, timestamps and surrogate keys."""
