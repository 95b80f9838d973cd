"""Column expressions for money, dates, statistics and display labels."""
