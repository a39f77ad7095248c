"""Ingest, model, validate and analyse a feed of incident records that are updated over time."""

__version__ = "0.1.0"
