"""Readers for the log tables, the cell-store export and count files."""
