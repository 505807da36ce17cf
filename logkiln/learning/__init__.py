"""Models for bot detection, segmentation, anomaly detection, forecasting and log template mining."""
