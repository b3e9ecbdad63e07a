"""Readers and loaders for the raw inputs: JSON activity logs and song documents."""
