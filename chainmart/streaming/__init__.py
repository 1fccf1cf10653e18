"""Structured Streaming jobs that keep the staged table and derived tables current."""
