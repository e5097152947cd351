"""assetlens: IT asset reconciliation and data-quality analysis on Spark DataFrames.

The package loads an asset register, an employee roster and a device-management
(MDM) enrollment export, cleans them, reconciles assets against enrollments,
profiles the result, builds dashboard tables and plants known faults for testing
audit rules. Every step is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the work is spread over the cluster.

Subpackages:

- ``functions``: column expressions (strict ISO dates, seeded uniform draws, NULL helpers).
- ``sources``: reading and writing extracts and staging tables (Parquet, CSV, catalog, JDBC).
- ``operators``: cleaning, reconciliation, profiling, distribution statistics,
  sampling and fault injection, dashboard tables.
- ``plans``: whole jobs over a folder of tables, one function per report or refresh.
- ``streaming``: Structured Streaming jobs over arriving enrollment extracts.
"""

__version__ = "0.1.0"
