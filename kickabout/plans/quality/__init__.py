"""Data quality checks against declared table constraints."""
