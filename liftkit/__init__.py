"""liftkit: uplift modelling for a retail loyalty programme, built on Spark.

The library turns card holders and their purchase lines into per-client
features, fits one classifier on contacted clients and one on controls,
scores clients by the difference of the two predicted response
probabilities, and evaluates that ranking on held-out clients.  It also
profiles the inputs, selects features and keeps feature tables current
from a purchase stream.

Subpackages
-----------
sources    declared schemas, readers, validated loads and writers
functions  column expressions shared by every job
operators  DataFrame-to-DataFrame building blocks (features, ranking,
           learners, importances, profiling, data checks)
plans      end-to-end jobs composed from the operators
streaming  Structured Streaming ingest and incremental tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
