"""plexus: Spark jobs for social, review, rating and post data.

The library is a set of ``DataFrame -> DataFrame`` operators plus the jobs that
wire them to tables:

* ``plexus.sources``   readers for the raw line formats and parquet tables, and sinks
* ``plexus.functions`` column expressions (hashtags, sentences, polarity, split buckets)
* ``plexus.operators`` the analyses: friend graph, reviews, ratings, clustering,
  recommendation, sentiment and heavy-hitter sketches
* ``plexus.plans``     jobs of the form ``job(spark, tables_dir)`` that read the tables,
  run one analysis and return its result
* ``plexus.streaming`` Structured Streaming jobs over posts and rating events

Operators never create a session, read a fixed path or collect their input.
"""

__version__ = "0.1.0"
