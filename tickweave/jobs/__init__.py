"""Batch jobs that write tables: the daily market load and store maintenance."""
