"""Column expressions: text cleaning, header lookup and vector arithmetic."""
