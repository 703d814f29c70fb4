"""marketyard: turn messy departmental exports of an online marketplace into a star schema with Spark.

The package reads families of export files (CSV, Parquet, JSON, Excel, HTML and pickle) as single
tables, cleans quantities, discounts, dates and flags with built-in Spark expressions, pairs and
aggregates order lines, and loads five dimensions and three facts with upserts, generated keys and
integrity checks. Every operator takes and returns DataFrames or Columns, so Catalyst plans whole
jobs at once.
"""

__version__ = "0.1.0"
