"""Churn uplift analytics on Spark: which members to target for retention outreach, and how many."""

__version__ = "0.1.0"
