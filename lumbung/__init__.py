"""Load, audit and analyse operational business data on Apache Spark.

The domain packages (``ride``, ``library``, ``bank``, ``campus``, ``factory``, ``shop``,
``clinic``, ``staff`` and ``audit``) contain jobs that take a Spark session and a data directory.
The jobs are built from ``operators`` and ``functions``, which work on any DataFrame.
"""

__version__ = "0.1.0"
