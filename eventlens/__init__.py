"""eventlens: event-time analytics for taxi, telemetry, trade, bike-share and Q&A-post data on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame, declared with the
DataFrame and SQL APIs so that Catalyst and AQE choose the physical plan. Stream forms use
Structured Streaming with watermarks and checkpoints.
"""

__version__ = "0.1.0"
