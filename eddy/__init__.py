"""eddy: table and stream analytics as composable Spark DataFrame jobs.

The package turns raw message-log captures, text lines and exported CSV lines
into typed tables, and computes word counts, top-k rankings, broadcast
lookups, routed and merged streams, and tumbling, sliding and running
aggregates over them.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch
tables and Structured Streaming inputs and Catalyst plans all of it.

Layout:

* ``eddy.functions``  column expressions (Java-style splitting, strict number parsing, time)
* ``eddy.sources``    table, file-stream and JDBC readers
* ``eddy.sinks``      text/CSV/JDBC/list/topic writers
* ``eddy.operators``  ingest, tokenising, routing, lookup, windows, lateness, top-k, sketches
* ``eddy.streaming``  streaming runners and stateful operators
* ``eddy.plans``      the end-to-end jobs, one function per job taking ``(spark, root)``
"""

__version__ = "0.1.0"
