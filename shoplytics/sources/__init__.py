"""Readers, load rules and stored tables."""
