"""Boosted-tree models: feature pipeline, training and two-stage scoring."""
