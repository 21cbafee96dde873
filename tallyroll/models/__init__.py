"""Models trained on the stored expense data."""
