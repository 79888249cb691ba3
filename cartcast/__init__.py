"""Reorder prediction and basket analytics for an online grocer, as PySpark jobs."""
