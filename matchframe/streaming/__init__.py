"""Structured Streaming jobs that keep the match store and derived tables current."""
