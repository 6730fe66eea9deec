"""Column expressions for link labels, URLs, statuses and response bodies."""
