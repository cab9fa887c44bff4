"""Structured Streaming jobs: each equals its batch twin when run to completion."""
