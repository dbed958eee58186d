"""Machine learning jobs: categorization, forecasting, segmentation, linking and anomaly detection."""
