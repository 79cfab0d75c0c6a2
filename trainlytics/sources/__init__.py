"""Readers and writers: raw extracts, stored layers, CSV exports, named views and tables."""
