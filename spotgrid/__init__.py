"""spotgrid: electricity-market analytics on Apache Spark.

The package ingests spot-price and production feeds (saved API responses or
topic messages), cleans and validates their JSON records, stores them in one
fact table and computes the dashboard reports and the per-area market signal,
all as DataFrame transforms built from Spark's own expressions.

Layout:

* ``functions``  Column helpers (JSON variant access, text, numbers, time, ids).
* ``sources``    Readers for the raw tables and the API envelope scan.
* ``operators``  DataFrame -> DataFrame transforms, grouped by subject.
* ``plans``      Jobs that read tables, run operators and write results.
* ``streaming``  Structured Streaming jobs over the message topics.
"""

__version__ = "0.1.0"
