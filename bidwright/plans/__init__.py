"""Batch jobs that read and write tables: the four pipeline stages and table maintenance."""
