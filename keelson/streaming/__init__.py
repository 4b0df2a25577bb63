"""Structured Streaming jobs over landed records and event feeds."""
