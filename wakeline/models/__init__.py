"""Machine learning models for AIS reports, with distributed training and inference."""
