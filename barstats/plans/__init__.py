"""Whole jobs over a feed folder: one function per published query, plus the full build."""
