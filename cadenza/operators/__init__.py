"""Reusable distributed operators: surrogate keys, latest row per key, run numbering, sketches, joins."""
