"""Retail jobs composed from the generic operators.

* ``documents``  documents to keyed tables (normalization) and its parts
* ``nesting``    relational tables to store and sale documents
* ``reports``    sales reports, top-k lists and summaries
* ``quality``    key, link, column-limit and total checks
* ``graph``      purchase graph, k-hop reach and category reach
* ``recommend``  co-purchase and learned recommendations
* ``loads``      validated loads, collections, layouts and exports
* ``generate``   seeded generation of tables and documents at any size
* ``landing``    batch ingestion of landed JSON-lines sale files
"""
