"""tableworks: table and stream analytics written on the Spark DataFrame, SQL and
Structured Streaming APIs.

Subpackages:

* ``sources``   -- file, JDBC, in-memory and catalog sources and sinks
* ``functions`` -- column helpers for strings and dates
* ``operators`` -- joins, aggregates, latest-per-key, set operations, ordering
* ``plans``     -- the reports over cars, movies, stocks, employees, orders and devices
* ``streaming`` -- file and table streams with checkpointed restarts and state tables

Every function takes and returns ``DataFrame`` or ``Column`` objects and leaves planning
and execution to Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
