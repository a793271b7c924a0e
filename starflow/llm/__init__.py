"""Operators for preparing text corpora: tokenising, de-duplication, quality, packing, search."""
