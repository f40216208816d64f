"""The genre classifier: examples, training, tuning, model persistence and metrics."""
