"""Parsing of raw text into typed rows, and incremental updates to the stored tables."""
