"""Models trained on historical data and evaluated on a later holdout period."""
