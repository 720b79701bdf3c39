"""Readers and writers for raw text, published JSON, stored tables and the shared scratch directory."""
