"""Structured Streaming jobs over arriving survey rows and model scores."""
