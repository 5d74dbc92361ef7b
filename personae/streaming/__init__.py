"""The real-time identity-label job on Structured Streaming."""
