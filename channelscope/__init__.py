"""channelscope: channel and video statistics on Spark.

The package turns landed API responses (nested JSON pages of channel and video
statistics) into a star schema of two dimensions and two periodic-snapshot fact
tables, checks and publishes those tables, and answers the reports built on
them. Everything is expressed with DataFrames, Spark SQL functions and
Structured Streaming, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  - Column expressions (run stamps, counters, file names, durations).
* ``sources``    - readers and writers: archived page tables, the raw landing
  folder, JSON, CSV and date-partitioned zones.
* ``operators``  - DataFrame-to-DataFrame steps: flattening, keyed facts,
  latest-row dimensions, joins, ranking, checks and metrics.
* ``plans``      - complete jobs that take a Spark session and a tables folder.
* ``streaming``  - checkpointed incremental ingest of newly landed files.
"""

__version__ = "0.1.0"
