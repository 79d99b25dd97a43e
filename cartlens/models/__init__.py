"""Models trained on the activity log, and their evaluation metrics."""
