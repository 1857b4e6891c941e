"""Readers and writers for input tables, raw text files, exports and persisted results."""
