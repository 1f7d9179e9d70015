"""Readers for the source tables, the provider board and the beneficiary documents."""
