"""Readers and writers for rating files, pair lists and stored tables."""
