"""Evaluation of model predictions, the purchase-rate baseline and features."""
