"""tallybook: a PySpark warehouse for retail-banking feeds.

Nine raw feeds (customers, accounts, account holders, ledger and card
transactions, daily balances, risk flags, branches and products) are cleaned,
normalized and assembled into privacy-safe dimensions, a signed transaction
fact, a daily account snapshot and a date-effective customer risk profile.
Data-quality checks, freshness rules, incremental upserts, streaming intake
and a set of reports run as Spark jobs over the same DataFrames.
"""

__version__ = "0.1.0"
