"""Jobs and named queries over a folder of input tables.

* ``job``       the ``Job`` that names every intermediate result once
* ``batch``     loading, scoring, statistics, serving tables, the batch-layer job
* ``refresh``   layer union, stats merge, the refresh job, trending and the dashboard reads
* ``speed``     the speed-layer streaming application and topic decoding queries
* ``feeds``     poll flattening, change feeds, topic messages, the streaming collector
* ``analysis``  correlation analysis and store-dump queries
"""
