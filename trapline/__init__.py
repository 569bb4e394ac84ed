"""trapline: security-log analytics for SSH and web decoys, built on Spark.

Modules:

* ``functions`` - column expressions (whitespace strip, strict JSON objects,
  access-line pattern, command classes, search patterns).
* ``sources`` - readers that turn stored tables into typed DataFrames.
* ``operators`` - ``DataFrame -> DataFrame`` transforms: routing, frequency,
  distinct counts, enrichment, payload hashing, account replay, profiles.
* ``plans`` - whole jobs and reports, with their stored outputs.
* ``streaming`` - Structured Streaming versions of the ingest and count jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
