"""Inference, validation and model comparison for magnitude models and event count forecasts."""
