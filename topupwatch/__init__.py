"""Batch and streaming analytics for the logs of a mobile top-up platform."""

__version__ = "0.1.0"
