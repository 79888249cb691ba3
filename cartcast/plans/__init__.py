"""End-to-end pipelines for ingestion, feature engineering, training and prediction."""
