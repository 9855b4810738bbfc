"""Readers and writers for the supported formats of labelled feature data."""
