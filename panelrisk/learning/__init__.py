"""Training, cross-validation and tuning of the sepsis classifiers with MLlib."""
