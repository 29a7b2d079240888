"""lexicell: text statistics and a wide-column movie catalogue on Spark.

Two families of batch jobs, each expressed with DataFrame and SQL functions so
that Catalyst plans them and executors run them in whole-stage generated code:

* text statistics over line files: word counts under three tokenization rules,
  words grouped by length, character counts of frequent words, per-file
  statistics, approximate vocabulary size and heavy hitters;
* a sparse wide-column catalogue stored as Parquet tables with one
  string-to-string map column per column family: table creation, bulk load
  from cell writes, upserts, and movie/person queries (filmographies, credits,
  co-star graphs, JSON export).

Packages:
    functions   column expressions (tokenizers, dates, ids, genres)
    sources     readers, catalogue tables and file sinks
    operators   DataFrame -> DataFrame transformations
    plans       end-to-end jobs taking (spark, data_dir)
    streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
