"""I/O for tables, files, stores and model endpoints."""
