"""trisk: triangle counting and stream frequency statistics on Spark.

Two families of jobs, both written as DataFrame plans that Catalyst and
Structured Streaming execute:

* graphs: exact triangle counts, colour-sampling and edge-group estimates,
  colour-triple shards, ingest and merge of edge lists;
* integer streams: exact frequencies, top-K, the second frequency moment,
  a signed Count Sketch and its error, and streaming versions of these.

Every function takes and returns DataFrames; query-level jobs in
``trisk.plans`` take ``(spark, root)`` where ``root`` is the folder that
holds the input tables as ``<name>.parquet``.
"""

__version__ = "0.2.0"
