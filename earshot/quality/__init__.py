"""Data quality reports: raw data issues and reconciliation across layers."""
