"""Structured Streaming jobs for ingestion, feature engineering and scoring."""
