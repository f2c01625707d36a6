"""Composite plans: the training, inference and feature tables."""
