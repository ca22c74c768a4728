"""Readers with declared schemas, the stored-document catalog, traversal of
tournament documents, feed games and dataset files."""
