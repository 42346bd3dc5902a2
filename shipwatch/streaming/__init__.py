"""Structured Streaming jobs that keep the five views current."""
