"""Model training, scoring and tuning on MLlib."""
