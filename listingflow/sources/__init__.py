"""Readers of the crawler's tables with declared schemas."""
