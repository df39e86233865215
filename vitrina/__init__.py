"""vitrina: relational retail tables to validated JSON document collections, on Spark.

The library turns flat store tables into nested documents, judges documents against
declarative collection contracts (required fields, types, patterns, ranges, enumerations,
list rules and unique keys) with a reason for every rejected document, loads accepted
documents into Parquet collection tables and serves key, range and nested-value lookups.

Everything is expressed with DataFrame operations so that Catalyst plans it: there are no
Python UDFs, RDDs or driver-side loops over data.
"""

__version__ = "0.1.0"
