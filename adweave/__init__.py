"""adweave: ad-impression, click-rate and keyword-expansion analytics on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.  Jobs in
``adweave.plans`` read named Parquet tables from a data folder and compose the
operators; ``adweave.streaming`` runs the incremental variants on Structured
Streaming.
"""

__all__ = ["session"]
