"""rookery: tournament outcome analytics on Spark.

Turns raw tournament records (stored API documents and a game feed) into a
deduplicated games table, a leak-free outcome dataset with pre-game features,
train/test splits, fitted outcome classifiers and their evaluation.

Sub-packages:

* ``sources``    - readers with declared schemas, document catalog, traversal,
                   feed games and dataset files.
* ``functions``  - column expressions (result codes, labels, ratings, URLs).
* ``operators``  - DataFrame-to-DataFrame building blocks (dedup, form,
                   filters, splits, models, metrics).
* ``plans``      - composed jobs (ingest, dataset, experiments, reports).
* ``streaming``  - Structured Streaming versions of the feed jobs.
* ``jobs``       - named entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
