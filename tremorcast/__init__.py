"""tremorcast: monthly seismic-risk forecasting and serving as Spark jobs.

The library turns an earthquake event feed into a region-by-month history
panel, fits a logistic model of "a magnitude 4.0+ event happens this month",
scores every past and future month, publishes a keyed serving table and its
key-value cell dump, and answers whole tables of lookup requests the way the
two lookup front ends (a text one and a typed one) do.

Subpackages:

* ``sources``   -- table readers with fixed schemas, shared storage helpers.
* ``functions`` -- column expressions: text trimming, number parsing and
  printing, big-endian byte codecs, row keys, distributed ranking.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one per query.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
