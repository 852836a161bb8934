"""vendora: a marketplace sales warehouse built on Spark DataFrames.

Raw order exports become dated bronze snapshots, cleaned silver tables and a
star schema (four dimensions and an order-item fact) with stable surrogate
keys and safe reruns; reports on revenue, products, geography and reviews
run over the star schema.  Every step is a DataFrame plan that Spark
partitions, shuffles and optimizes; nothing is collected to the driver.

Subpackages:

* ``functions`` - column expressions (parsing, casing, calendar, money).
* ``operators`` - generic DataFrame operators (dedup, medians, lookups,
  surrogate keys, grouped totals, top-k, anti-joins).
* ``sources`` - CSV exports, bronze snapshots, silver tables, load audit and
  JDBC sinks.
* ``plans`` - the sales model: cleaners, dimensions, fact, warehouse loads,
  constraint checks, reports and the whole job.
* ``streaming`` - incremental processing of new bronze snapshots.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
