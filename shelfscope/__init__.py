"""Product-search visibility analytics on Apache Spark.

Captured marketplace search-result pages (nested API pages and CSV listing
rows) are cleaned into a silver listing table, folded into a type-2 product
history and a star schema, and reported per keyword and per badge
combination per day.  Every operator is a function from DataFrames to a
DataFrame (or Columns to a Column); only the modules under ``plans`` and
``sources`` trigger Spark actions or write storage.
"""

__all__ = ["schemas"]
