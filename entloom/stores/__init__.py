"""Persistent tables that jobs update through atomic commits."""
