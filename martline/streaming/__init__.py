"""Structured Streaming jobs: the streamed fact load, stream analyses and toll streams."""
