"""Structured Streaming jobs that apply the batch rules to data as it arrives."""
