"""Column expressions for money, time, distance and text."""
