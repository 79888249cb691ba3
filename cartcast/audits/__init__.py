"""Data quality checks for input errors that would silently distort features and labels."""
