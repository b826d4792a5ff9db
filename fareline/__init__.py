"""fareline: a Spark-native analytics build for metered taxi trip records.

Raw monthly trip files and three lookups are staged, cleansed, deduplicated
and enriched into a trip fact, two dimensions and four aggregate marts, with
data-quality checks gating publication and dashboard answers on top.
"""
