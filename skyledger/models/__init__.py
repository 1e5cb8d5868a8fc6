"""Machine learning models. Each is trained on aggregates, so training cost doesn't grow with the row count."""
