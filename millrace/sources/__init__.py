"""Readers, parsers and writers for the line-oriented inputs and outputs."""
