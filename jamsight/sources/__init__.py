"""Readers for the report history, CSV landing folders, the message feed and model tables."""
