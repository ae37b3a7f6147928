"""Structured Streaming jobs: trends kept up to date as rows arrive."""
