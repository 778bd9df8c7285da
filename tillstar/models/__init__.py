"""Forecasting, scoring and recommendation models trained on the star schema."""
