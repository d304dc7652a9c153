"""loomledger: a Spark-native sales and stock warehouse.

Report files arrive as multi-section CSV text. The library splits them into
sales and stock sections, cleans and deduplicates the rows, loads raw tables
in full or incrementally, builds a calendar / customer / product star schema
around a sales fact, computes the reports and data-quality checks, and gates
CSV exports on those checks. Every step is a DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
