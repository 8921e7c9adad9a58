"""Column expressions: payload parsing, event time, UTC time parts and the alert JSON."""
