"""I/O for typed tables, text files, output directories and commit logs."""
