"""lotbook: retail inventory costing and daily stock accounting on Spark.

Point-of-sale receipts are taken in, costed against stock lots (sales,
returns, oversells, commission sales, bundles and fresh goods cut from other
goods) and folded into reconciled daily purchase, sale and stock ledgers of
stores and distribution centres, exact to the cent.

Every operator is a function from DataFrames to DataFrames; the jobs in
``lotbook.plans`` read a folder of Parquet tables and run them.
"""

__version__ = "0.1.0"
