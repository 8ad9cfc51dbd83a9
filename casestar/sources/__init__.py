"""Reading and writing tables and raw files."""
