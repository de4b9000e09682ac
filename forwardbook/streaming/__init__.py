"""Structured Streaming jobs that process the change feeds as their files arrive."""
