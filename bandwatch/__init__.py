"""bandwatch: windowed threshold alerting on sensor readings, built on Spark.

Readings arrive as JSON on a message topic or as JSON-lines files. The package
parses them, averages temperature and humidity over sliding event-time windows
(with watermarks for late data on streams), matches the means against a table
of alert bands, and publishes one JSON alert per matching window and rule. The
same DataFrame transforms run on batch tables and on Structured Streaming.
"""

__version__ = "0.1.0"
