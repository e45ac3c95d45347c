"""chartlens: Spark-native analytics for daily music charts and live chart feeds.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions; the ``plans`` package wires them into jobs over a data folder and
the ``streaming`` package runs the incremental variants on Structured Streaming.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
