"""Joins, windows and rankings that keep results exact and partitions balanced under key skew."""
