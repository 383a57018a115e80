"""threadlens: analytics over question-and-answer discussion threads on Spark.

The library loads delimited exports and message topics of questions and answers,
scores text sentiment against a lexicon, aggregates answer sentiment per question,
ranks trending questions, detects changed records, folds late updates into keyed
tables (in batch and with Structured Streaming), builds serving tables that answer
per-question reads, and measures how sentiment correlates with engagement.

Subpackages:

* ``threadlens.functions``  column expressions (parsing, time, text, keys, sentiment)
* ``threadlens.sources``    readers and decoders for exports, topics, polls, store dumps
* ``threadlens.operators``  DataFrame operators (stats, latest-per-key, layers, ranking, ...)
* ``threadlens.streaming``  streaming sources, keyed tables and stateful change feeds
* ``threadlens.plans``      end-to-end jobs and named queries over a folder of input tables
* ``threadlens.tables``     versioned Parquet tables and batch logs (atomic replace, replay-safe folds)

``python -m threadlens`` runs the batch, refresh, speed-layer and collector jobs.
"""

__version__ = "0.1.0"
