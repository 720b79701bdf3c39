"""Structured Streaming jobs. Each starts and returns its queries; use `runs.await_queries` to wait for them."""
