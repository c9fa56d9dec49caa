"""Model training, tuning, persistence and explainability, built on MLlib."""
