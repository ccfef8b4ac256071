"""Readers for message logs, offset ranges and batch record tables."""
