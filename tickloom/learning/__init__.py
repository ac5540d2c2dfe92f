"""Models trained on the tick archive."""
