"""Tables maintained incrementally by Structured Streaming, with exactly-once semantics across restarts."""
