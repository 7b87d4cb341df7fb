"""I/O for input tables, CSV exports, output tables and scratch storage."""
