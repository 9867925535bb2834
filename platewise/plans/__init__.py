"""Multi-step jobs: hyperparameter tuning, model publishing, and the scheduled pipeline from ingestion to scoring."""
