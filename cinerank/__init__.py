"""cinerank: rank tagged, rated catalogues (movies and their user ratings) on Spark.

The library is a set of DataFrame-to-DataFrame operators, Column expressions and
ready-made jobs. Everything runs as built-in Spark SQL expressions, so the work is
planned by Catalyst, executed by whole-stage code generation and distributed by
Spark's shuffles; nothing is collected to the driver.

Sub-packages:

* ``cinerank.functions``  Column expressions: title/year parsing, genre lists, regex matching, rounding.
* ``cinerank.sources``    Readers and writers: CSV, text lines, Parquet, JSON, schema reports, converters.
* ``cinerank.operators``  Filters, aggregates, joins, rankings and set operations over DataFrames.
* ``cinerank.plans``      End-to-end jobs (top N per genre in several flavours, warehouse load, genre index).
* ``cinerank.streaming``  The top-N-per-genre ranking kept current over a stream of ratings.
"""

__version__ = "0.1.0"
