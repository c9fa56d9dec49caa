"""Feature engineering: build one row of model inputs per member from a roster and three activity logs."""
