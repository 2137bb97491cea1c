"""Jobs that train, apply, explain and evaluate default prediction models."""
