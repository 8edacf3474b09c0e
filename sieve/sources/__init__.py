"""Readers and writers: declared table schemas, CSV staging and readers, heart-cell parsing."""
