"""Spend analyses, implemented as DataFrame transformations."""
