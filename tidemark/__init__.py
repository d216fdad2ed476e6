"""tidemark: keep search indexes in step with a shop database and a metric topic, on Spark.

The library mirrors keyed tables from change logs, maintains join-and-aggregate views
(spend per user, sold lines per product), folds metric readings over tumbling windows,
turns results into idempotent index actions, and generates synthetic shop tables for
load tests. Every operator is a DataFrame -> DataFrame function shared by batch and
streaming jobs; I/O sits at the edges in ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"
