"""waymark: turn crawled pages of an attraction catalogue into a geocoded table of places.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   -- reading the stored tables and text files, and the file sinks.
* ``functions`` -- column expressions for the text rules (markup cutting, record
  splitting, field cleaning, reply parsing, CSV formatting).
* ``operators`` -- relational steps: page digests, harvest joins, cleaning,
  parsing, reply resolution, geocoding, carry-forward, reports.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- the same jobs over Structured Streaming sources.

Nothing calls the network: pages and geocoder replies are joined from tables.
``python -m waymark`` runs the jobs from the command line.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
