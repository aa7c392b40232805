"""salesledger: daily sales consolidation and reporting for a restaurant chain, on Spark.

Branches deliver daily order files, a chain-wide file lists the order lines, and four
lookup tables (products, branches, states, countries) come from the operational
database. The library reads them with declared schemas, consolidates orders and lines
into one named sales table, and derives sales, quality and forecasting reports.
Every transform is a function from DataFrames to DataFrames; only ``sources``,
``plans`` and ``streaming`` touch storage, and callers pass the session and paths.
"""

__all__ = ["schemas", "session"]
