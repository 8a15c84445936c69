"""Load models, recursive forecasts and the anomaly detector."""
