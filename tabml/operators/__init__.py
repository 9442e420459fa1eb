"""DataFrame operators: scans, sampling, encoding, models, ROC and tuning."""
