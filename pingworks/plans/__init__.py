"""End-to-end analyses over the ping feed and the network tables.

Each function takes DataFrames (and parameters) and returns a lazy
DataFrame with the documented columns; reading and writing stay with the
caller, so a caller can hand in a day-partitioned table and have Spark
prune it.
"""
