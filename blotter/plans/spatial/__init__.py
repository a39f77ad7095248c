"""Spatial analyses, restricted to incidents with valid coordinates."""
