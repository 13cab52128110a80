"""millrace: batch and streaming analytics jobs on Apache Spark.

The library turns raw line-oriented data (web access logs, service daemon
logs, tab-separated token files, usage records, adjacency lists) into
reports with plain DataFrame plans:

* ``sources``   read line tables, parse them into typed rows, write outputs;
* ``functions`` reusable column expressions (Java-style splitting, time buckets);
* ``operators`` DataFrame-in, DataFrame-out jobs (KPIs, joins, ranking, graphs);
* ``plans``     named queries over a data folder, one function per report;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
