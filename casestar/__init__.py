"""casestar: a Spark-native warehouse for repeatedly revised case feeds.

Raw regional deliveries are landed as files (bronze), cleansed, reduced to the
newest row per case and merged by version into a partitioned current-state
table (silver), from which a calendar, four surrogate-key dimensions and a
fact table are derived (gold). Every step is a DataFrame job, so the work is
planned by Catalyst and runs on the cluster.

Sub-packages:

* ``functions``  column expressions (trimming, title case, day-first parsing,
  calendar parts);
* ``operators``  DataFrame -> DataFrame building blocks (cleansing, newest row
  per key, version-gated merge, dimensions, facts, reports);
* ``sources``    reading and writing tables and raw files (CSV landing and
  scanning, partitioned Parquet tables with partition swaps, compaction);
* ``plans``      the warehouse jobs, each a function of a Spark session and the
  folder that holds the input tables;
* ``streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
