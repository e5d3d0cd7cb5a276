"""Risk model features, time-based splits, training, evaluation and persistence."""
