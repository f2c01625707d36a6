"""Listing analytics and lead prediction for a used-vehicle marketplace, on Spark.

Daily listing snapshots, engagement counters and seller order lines become
training and scoring tables; features, gradient-boosted models and two-stage
scoring run as distributed DataFrame jobs.
"""
