"""featurekiln: a Spark-native feature store engine.

Turns raw event and catalog tables into windowed per-entity features, builds
leak-free training sets with point-in-time joins, keeps latest-value tables
current through batch, incremental and streaming updates, enriches request
tables or streams with stored and on-demand features, gates data with
validation suites, reports drift, freshness and coverage, and trains models on
the result.  Every job is a Spark DataFrame plan; nothing is collected to the
driver except small report rows and model metadata.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
