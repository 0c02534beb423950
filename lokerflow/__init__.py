"""lokerflow: job-postings load and reporting on Apache Spark.

The package turns stored job-board pages into a raw batch of postings,
stages the batch by day, cleans and de-duplicates it into a postings
table partitioned by posting date, and computes the hiring and salary
reports of a dashboard, plus a skill-based recommender.  Everything is
expressed as DataFrame transformations so Catalyst can prune, push down
and plan the work on a cluster.

Layout:

* ``functions``  Column -> Column parsers (dates, places, salaries, text).
* ``sources``    readers and writers for the staging, postings, geo and CSV files.
* ``operators``  DataFrame -> DataFrame steps (cleaning, joins, reports,
                 audits, sketches, HTML extraction, recommender).
* ``plans``      composed jobs: extract, transform, daily load, dashboard.
* ``streaming``  Structured Streaming versions of the load and the extraction.
* ``jobs``       ready-made jobs over a folder of Parquet tables, each a
                 function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
