"""Statistical models that support the rules: classification, anomaly detection and segmentation."""
