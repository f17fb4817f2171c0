"""clusterlens: clustering and distance-based anomaly detection on Spark tables.

Connection-summary records are turned into numeric and one-hot feature
vectors, clustered with k-means, scored by their squared distance to the
nearest centre, and the farthest records are flagged.  Every job is a Spark
DataFrame plan; only small models (vocabularies, scales, centres, thresholds)
ever reach the driver.
"""
