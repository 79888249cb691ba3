"""Build the model table from order history: one feature row per held-out order and product."""
