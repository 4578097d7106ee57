"""Models trained on historical observations."""
