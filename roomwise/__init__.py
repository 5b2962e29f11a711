"""roomwise: building-sensor occupancy analytics and account-table jobs on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O kept at the edges:

* ``sources``   - readers for landed broker records, thermostat file drops, device polls,
                  the training file, the account tables and the per-minute store.
* ``functions`` - reusable column expressions (timestamp parsing, JSON decoding, email rules).
* ``operators`` - the data work: decoding, fusion, quality reports, device polls, the
                  occupancy model, the minute store and its views, account jobs, analytics.
* ``plans``     - runnable jobs with typed entry points that read tables and write results.
* ``streaming`` - the same operators as Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
