"""Readers and writers: point tables, centre sets, tags, point files and labelled files."""
