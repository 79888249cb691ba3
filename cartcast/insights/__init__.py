"""Repeat purchase reports by product, by category and over time."""
