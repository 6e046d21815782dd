"""Reusable distributed DataFrame transformations."""
