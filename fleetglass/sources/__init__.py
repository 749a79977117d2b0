"""Readers, writers and the metadata that makes writes safe to rerun."""
