"""Exploratory analysis: data quality, feature screening, page engagement and outreach treatment effects."""
