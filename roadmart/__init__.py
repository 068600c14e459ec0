"""roadmart: a Spark-native warehouse for hourly road-traffic and weather readings.

The package validates landed readings against a source contract, quarantines
bad rows with a reason, loads the rest idempotently into a raw table with a
high-water mark, builds a star schema with hourly, weather and congestion
marts, runs data tests and serves report queries.  Every operator is an
ordinary DataFrame function, so Catalyst plans and Spark distributes the work.

Sub-packages:

* ``functions`` - column expressions (parsing, rounding, hashing, calendar).
* ``sources``   - landed tables, CSV files, archives and warehouse storage.
* ``operators`` - validation, models, marts, checks, merges, reports, profiles.
* ``plans``     - the jobs (ingest, model build, dashboard, daily chain) and
                  the catalog of named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and the marts.
"""

__all__ = ["session"]
