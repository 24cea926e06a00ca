"""Readers and writers for input datasets, CSV exports, JSON messages, stored tables and saved models."""
