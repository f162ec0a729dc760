"""Prediction and scoring models trained on the hospital's tables."""
