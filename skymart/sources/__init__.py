"""Readers of raw deliveries: stored raw tables and delivered CSV files."""
