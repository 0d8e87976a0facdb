"""Training, scoring, tuning and explaining models."""
