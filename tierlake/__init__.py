"""tierlake: a lakehouse analytics library on Apache Spark.

Raw exports and topic messages land in bronze, are conformed and validated
into silver, and are aggregated into gold marts; history, features, retrieval
and training tables are built from silver.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session"]
