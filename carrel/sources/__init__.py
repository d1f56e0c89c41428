"""Readers and writers for consortium tables, databases, CSV reports and tables persisted between runs."""
