"""DataFrame operators: each takes DataFrames and returns a DataFrame plan.

* ``stats``        per-question answer statistics, stats merge, bucket distributions
* ``latest``       latest (or best) row per key with one partial aggregate
* ``layers``       union of the latest and history layers, current state per key
* ``ranking``      trending and newest top-k lists, refreshes, trending after every batch
* ``changes``      change feeds (lag per key and time chunk, optional daily reset)
* ``correlation``  engagement points, Pearson coefficients, Bernoulli sample
* ``serving``      serving tables, point and prefix reads, display formatting
* ``sentiment``    scoring rows of text against a lexicon DataFrame
"""
