"""Data quality checks that validate incoming requests and stored tables against the declared constraints."""
