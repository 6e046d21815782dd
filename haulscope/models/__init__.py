"""Models trained on reading history: prediction, forecasting, clustering and anomaly detection."""
