"""Column expressions: event-time alignment, tokenising, record formatting."""
