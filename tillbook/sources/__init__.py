"""File I/O layer: declared schemas, landed feeds and the tables that jobs write."""
