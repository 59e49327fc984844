"""tripmarts: conform drifting monthly trip feeds and build trip-volume marts on Spark.

Layers: ``sources`` (feed specs, raw tables, delivery files, sinks),
``functions`` (study window, calendar parts, rounded ratios), ``operators``
(DataFrame-to-DataFrame building blocks), ``plans`` (silver builds, marts,
findings, quality reports), ``streaming`` (continuous and incremental loads)
and ``jobs`` (ready-made jobs over a folder of raw tables).
"""

__version__ = "0.1.0"
