"""Integrity audits across all tables, and cleansing of customer master data."""
