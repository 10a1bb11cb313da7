"""Readers and writers for tables, ordered text files, databases and checkpoints."""
