"""Readers and writers with fixed schemas, and commit markers on shared storage."""
