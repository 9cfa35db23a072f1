"""Readers and writers for tables, text file directories, index files and saved indexes."""
