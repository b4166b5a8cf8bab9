"""Readers for the delivered tables, delimited text and sparse labelled lines."""
