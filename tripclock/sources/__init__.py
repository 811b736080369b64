"""Readers and writers for input tables, raw files, text feeds, requests and stored results."""
