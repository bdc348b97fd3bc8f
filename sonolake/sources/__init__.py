"""Readers and writers for files, stored tables, the catalog and relational databases."""
