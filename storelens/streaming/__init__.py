"""Live tables kept current with Structured Streaming."""
