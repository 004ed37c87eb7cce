"""silverline: a Spark-native clickstream ETL.

Raw e-commerce behaviour events (CSV files, Parquet tables or JDBC tables) are
cleaned into one analysis-ready "silver" table, either as a full snapshot or
incrementally from a stored high-water mark, with a run ledger for audit.

Subpackages:

* ``functions``  -- column expressions (category levels, calendar features,
  default fills, CSV field parsing).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, bot-session filter,
  enrichment, conforming to the target's types).
* ``sources``    -- tables and connectors (CSV lines, committed Parquet tables,
  high-water-mark store, run ledger, JDBC).
* ``plans``      -- whole jobs (silver transform, full and incremental runs,
  CSV loads, backfills, audits).
* ``streaming``  -- the incremental run as a checkpointed file stream.
"""

__version__ = "0.1.0"
