"""Models trained on stored visits."""
