"""tessera: business-data analytics on Spark DataFrames.

Composable operators (ingestion, cleaning, joins, nested records, aggregation,
ranking, bulk upserts, data-quality checks, table snapshots) and the domain
jobs built from them: expenses, attendance, retail inventory and sales, web
orders, clinic appointments (bronze/silver/gold) and text statistics.

Every function takes and returns Spark DataFrames, so Catalyst plans the whole
job; nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
