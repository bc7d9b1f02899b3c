"""jamsight: road-congestion analytics and rerouting on Apache Spark.

The package cleans congestion reports (CSV exports or a JSON message feed),
learns LOW / MEDIUM / HIGH congestion levels from the report history with
k-means, and for every time window and spatial bucket classifies each street
and offers the least-loaded other streets as detours.  Every step is a
DataFrame-to-DataFrame function, so the same code serves batch tables and
Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
