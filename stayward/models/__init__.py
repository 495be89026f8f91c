"""Classifiers, hyperparameter tuning and model persistence."""
