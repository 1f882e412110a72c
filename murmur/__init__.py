"""murmur: a Spark-native social-listening engine.

The engine follows a hashtag across a post feed, keeps each new post once,
classifies its author by reach, scores its sentiment against a lexicon,
publishes flattened records to a topic, replies through an outbox, and stores
one result row per post in Parquet for dashboards.  A companion job turns
archived cluster-manager status responses into service-health tables.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so
that Catalyst plans the work and executors do it; no data row passes through
the Spark driver.
"""

__version__ = "0.1.0"
