"""Structured Streaming jobs: ingesting point files, labelling and running statistics."""
