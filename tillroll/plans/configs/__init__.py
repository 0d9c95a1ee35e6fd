"""Packaged job configurations (YAML)."""
