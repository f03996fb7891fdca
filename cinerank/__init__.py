"""cinerank: ratings analytics on Spark DataFrames.

The package works on a rated, tagged catalogue: users, movies whose genres are a
``|``-separated list, and the star ratings that link them. It reads the archive
tables (Parquet) and the raw ``::``-delimited delivery files, and answers the
questions a ratings team asks of them: best-rated titles, genre counts, cohort
bands, delivery quality, sessions, similarity and more.

Layout:

* ``cinerank.functions`` - column expressions (line parsing, genre tokens, titles, time).
* ``cinerank.sources`` - readers and writers (archive tables, delivery lines, text sinks).
* ``cinerank.operators`` - reusable ``DataFrame -> DataFrame`` operators.
* ``cinerank.plans`` - ready-made reports and jobs taking ``(spark, data_dir)``.
* ``cinerank.streaming`` - Structured Streaming versions of the delivery jobs.
"""

__version__ = "0.1.0"
