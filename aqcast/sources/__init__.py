"""Readers and writers for tables, files, topics and providers."""
