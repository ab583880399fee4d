"""Column expressions for cleaning and matching raw text fields."""
