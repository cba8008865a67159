"""Readers: raw line tables, the POS feed, copybook layouts and CSV layers."""
