"""Credit-portfolio monitoring on Spark.

Marts, data-quality rules, risk analytics and dashboard views over a
loan-by-month panel, written with the DataFrame API. Every function takes
DataFrames (or a folder of Parquet tables) and returns a lazy DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
