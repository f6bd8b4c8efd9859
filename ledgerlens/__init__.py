"""ledgerlens: portfolio analytics for exchange accounts and trading bots on Apache Spark.

The package values exchange accounts from captured exchange replies, keeps a balance
history, computes day, month and year returns for every user in one pass, reports on
bots and accounts, cleans and summarises webhook logs, and applies validated change
batches and retention to the stored tables.

Every operator is a plain function from DataFrames to a DataFrame.  Operators never
collect data to the driver or loop over tenants: a per-user parameter of a single-user
request becomes a grouping key, a point lookup becomes a semi join against a DataFrame
of keys, and "now" becomes an explicit ``as_of`` argument.
"""

__version__ = "0.1.0"
