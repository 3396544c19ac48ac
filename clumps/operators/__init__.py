"""Clustering operators over point DataFrames (``point_id`` plus coordinate columns)."""
