"""Readers for tables, topics and daily market files."""
