"""Column expressions for timestamps, coordinates and JSON values."""
