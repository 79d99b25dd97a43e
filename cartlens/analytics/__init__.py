"""Marketplace analytics, implemented as DataFrame transformations."""
