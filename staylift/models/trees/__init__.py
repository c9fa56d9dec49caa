"""Histogram-based gradient-boosted trees, with many models sharing each pass over the data."""
