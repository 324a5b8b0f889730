"""Social-post ingestion and influencer analytics on Apache Spark.

The package turns a raw retweet feed into flat landing records, loads them
into a typed retweet table and computes influence, reach, cascade, topic,
sentiment, geography and budget reports from it.  Every step is a
``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - column expressions: parsing, text cleaning, tokens, sentiment.
* ``sources``   - table, landing-file, stream and JDBC readers and writers.
* ``operators`` - DataFrame transforms: ingest, typing, snapshots, analytics.
* ``streaming`` - restartable Structured Streaming jobs.
* ``plans``     - ready-made jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
