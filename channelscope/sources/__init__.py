"""Readers and writers: archived page tables, the landing folder, JSON, CSV and published zones."""
