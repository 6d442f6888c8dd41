"""starfold: a Spark-native star-schema warehouse for business-review feeds.

The package turns raw feeds of businesses, users, reviews, tips and check-ins
into typed staging tables, three dimensions and five fact tables, checks them,
and answers analytics questions over them. Every step is a DataFrame or Spark
SQL plan, so Catalyst prunes, pushes down and plans the shuffles.

Sub-packages:

* ``sources``   - readers for the raw feeds (Parquet, JSON Lines, CSV folders).
* ``functions`` - column expressions shared by the jobs (conforming, keys, geo).
* ``operators`` - DataFrame -> DataFrame building blocks (staging, model,
  loading, layout, quality, analytics, graph, similarity, learning, changes).
* ``streaming`` - Structured Streaming ingest jobs.
* ``plans``     - runnable jobs that take a SparkSession and a folder of feeds.
"""

__version__ = "0.1.0"
