"""strata: layered claims and payments data pipelines on Apache Spark.

Raw landed records are validated, quarantined, checked for quality and refined
through bronze, silver and gold layers into fact and dimension tables. Tables
are kept current with incremental merges and type-2 history. Every operator is a
function of DataFrames built from Spark's DataFrame and SQL APIs, so Catalyst
plans the whole chain and the work runs on the executors.
"""

__version__ = "0.1.0"
