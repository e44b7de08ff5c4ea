"""Readers and writers for the supported fill input and output formats."""
