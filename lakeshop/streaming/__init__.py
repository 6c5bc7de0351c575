"""Structured Streaming jobs and the retry-safe sinks they write through."""
