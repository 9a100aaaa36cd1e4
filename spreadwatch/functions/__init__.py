"""Column expressions for timestamps, JSON, symbols, exact spreads and display formatting."""
