"""Structured Streaming jobs that read from landing folders. All can be stopped and resumed."""
