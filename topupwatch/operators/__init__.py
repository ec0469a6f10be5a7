"""Skew-resistant DataFrame operators shared by the reports."""
