"""Model training, tuning, persistence and inference, from the baseline to boosted trees."""
