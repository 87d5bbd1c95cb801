"""comercia: retail data held as relational tables or nested documents, on Spark.

The package generates repeatable sales data at any scale, nests relational tables
into store and sale documents, normalizes documents back into keyed tables, checks
keys, links, column limits and totals, loads and exports both forms, ingests landed
JSON-lines sale files in batch or as a stream, and reports on sales.

Layout:

* ``functions``  column expressions (timestamps, text, money, seeded hashes)
* ``operators``  schema-independent DataFrame operators (dense ids, ordered
  nesting, first/last-seen lookups, key checks, sketches, sampling, graph walks)
* ``sources``    readers and writers (tables, JSON documents, exports, loads)
* ``plans``      the retail jobs composed from the operators
* ``streaming``  Structured Streaming ingestion of landed sale files
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
