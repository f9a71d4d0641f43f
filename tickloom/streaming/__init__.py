"""Structured Streaming jobs that update tables incrementally as trades, bars and files arrive."""
