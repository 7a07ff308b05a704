"""Training, tuning, storing and applying ranking models."""
