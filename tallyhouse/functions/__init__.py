"""Column expressions: event-time parsing, message decoding and money arithmetic."""
