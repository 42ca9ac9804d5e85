"""Column expressions for time arithmetic, punch parsing and attendance rules."""
