"""Column expressions: flags, time arithmetic, account classes, exact sums, safe parsing."""
