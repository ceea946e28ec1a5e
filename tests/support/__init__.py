"""Shared test helpers: small tables, comparisons and brute-force reference implementations."""
