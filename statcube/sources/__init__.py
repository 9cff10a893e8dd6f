"""Readers of landed tables and files, and the result sinks."""
