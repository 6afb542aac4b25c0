"""Catalog tables, load versions and keyed merges."""
