"""Battery cell consistency analytics for an electric vehicle fleet, built on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. The runnable jobs are in ``plans`` (batch) and ``streaming``.
"""

__version__ = "0.1.0"
