"""Load CSV deliveries and merge them into existing tables."""
