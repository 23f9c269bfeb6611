"""Purser: feature tables, boosted-tree training, a model registry and batch scoring, all on Spark."""

__version__ = "0.1.0"
