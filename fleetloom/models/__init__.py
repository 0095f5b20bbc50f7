"""Prediction and recommendation models trained on historical fleet data."""
