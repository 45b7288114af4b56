"""Prediction and clustering models trained on the sales tables."""
