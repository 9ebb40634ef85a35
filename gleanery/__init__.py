"""Gleanery: turn harvested research-data metadata into a classified catalog, on Spark."""

__version__ = "0.1.0"
