"""Readers, writers and the loader of the delivery tables."""
