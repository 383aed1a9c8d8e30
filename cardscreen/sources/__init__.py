"""Readers and writers for external systems: delimited files, databases and the message topic."""
