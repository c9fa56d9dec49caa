"""Shared utilities for corpus operators: scratch tables, skew joins, word splitting and connected components."""
