"""Relational operators Spark lacks as one call, composed from DataFrame operations."""
