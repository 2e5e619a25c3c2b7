"""Churn model training, scoring, explanation and persistence."""
