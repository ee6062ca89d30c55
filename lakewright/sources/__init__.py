"""Readers and writers for input datasets, files, catalog tables, databases, topics and email."""
