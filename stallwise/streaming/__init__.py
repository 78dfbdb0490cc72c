"""The business rules as Structured Streaming queries."""
