"""fraudscope: fraud analytics for job-board data on Spark DataFrames.

The package profiles and cleans raw posting exports, builds categorical and
TF-IDF features, splits and rebalances classes reproducibly, trains and
compares MLlib classifiers, evaluates logged model scores, and runs sequence,
corpus and map-tile analytics over the board's event log and reference tables.

Layout:
    sources    declared schemas, readers that fail on missing columns, writers
    functions  column expressions (lenient parsing, UTC calendar helpers, text)
    operators  DataFrame -> DataFrame building blocks
    plans      jobs of (spark, base_dir) that read the tables and compose operators
    streaming  Structured Streaming versions of the ingest, merge and scoring jobs
"""

__version__ = "0.1.0"
