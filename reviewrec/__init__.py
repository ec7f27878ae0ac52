"""Review analytics and sentiment-aware recommendation on Spark.

The package turns a raw review dump, a product catalogue and a queue of
recommendation requests into validated tables, a text sentiment model, a
blended rating matrix, an ALS factor model, recommendations and report
tables. Every operator is a function from DataFrames to DataFrames; the
``plans`` package wires them into jobs over a data directory and the
``streaming`` package runs the ingestion and running reports on
Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
