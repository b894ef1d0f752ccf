"""Reusable distributed DataFrame operators, independent of storage locations."""
