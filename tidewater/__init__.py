"""tidewater: Spark-native analytics for ride events, car telemetry, trades, mail and graphs.

Every job is a plain function from DataFrames to a DataFrame, so the same
logic serves batch tables and Structured Streaming sources.  See README.md.
"""

__version__ = "0.1.0"
