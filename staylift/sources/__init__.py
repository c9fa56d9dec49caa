"""Readers and writers for Parquet tables, CSV deliveries, the outreach list and bucketed upsert tables."""
