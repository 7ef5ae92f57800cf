"""skylane: airline on-time analytics on Spark.

Cleans raw on-time exports into keyed flight records, reports on departure
delays, trains and evaluates a cross-validated decision tree that predicts
long delays, and scores a live stream of flight messages with that model.
Every job is a DataFrame plan (or a Structured Streaming query) that Spark
partitions, shuffles and optimizes itself.
"""

__version__ = "0.3.0"
