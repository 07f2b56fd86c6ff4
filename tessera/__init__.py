"""tessera: retail popularity analytics and outlier-tolerant k-center clustering on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``tessera.sources``   parse raw export lines, raw point files and typed point tables
* ``tessera.functions`` column expressions (field parsing, distances)
* ``tessera.operators`` single relational steps (popularity, distance joins, sketches, samples)
* ``tessera.plans``     iterative algorithms and whole jobs (farthest-first, coresets, greedy covering)
* ``tessera.streaming`` Structured Streaming jobs over the online-store feed
* ``tessera.catalog``   ready-made queries that read a folder of Parquet tables
"""

__version__ = "0.1.0"
