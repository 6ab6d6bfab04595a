"""Readers, parsers and writers of stored and landed data."""
