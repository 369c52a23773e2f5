"""Readers, writers, run folders and catalog registration."""
