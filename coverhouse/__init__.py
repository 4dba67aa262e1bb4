"""coverhouse: an insurance policy data warehouse built on Spark DataFrames.

The package cleans raw daily extracts, stages weekly customer, policy and
payment feeds, keeps type 2 history for customers, addresses and policies,
loads transaction facts with point-in-time lookups, checks keys and
constraints, and answers reports over the result.

Layout:

* ``functions``  column expressions (date parsing, text rules, hashing)
* ``operators``  reusable DataFrame operators (first-by-order, dense ids,
  type 2 history, point-in-time joins, quality checks)
* ``sources``    feed readers, CSV extract parsing, CSV export and the
  snapshot-based warehouse store
* ``plans``      the warehouse jobs and reports, one function per query
* ``streaming``  Structured Streaming versions of the incremental loads
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
