"""starflow: a marketplace lakehouse on Apache Spark.

Raw landing tables of an online marketplace are validated into bronze tables,
cleaned and upserted into silver tables (latest row per key), and combined into
a gold star schema (seven dimensions with history and a sales fact).  The same
DataFrame functions serve one-shot batch jobs and incremental Structured
Streaming refreshes.

Sub-packages:

* ``functions``  -- column expressions (scalar functions, text, geography)
* ``operators``  -- reusable DataFrame operators (rules, keyed merges, lookups)
* ``sources``    -- landing-table schemas and readers, table registration
* ``plans``      -- the marketplace model: bronze, silver, gold and reports
* ``streaming``  -- incremental keyed tables, refreshes and live aggregates
"""

__version__ = "0.1.0"
