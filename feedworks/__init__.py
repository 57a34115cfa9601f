"""feedworks: promo-code sales and ad feeds turned into daily fact tables, on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O at the edges:

* ``functions``  column expressions (date and amount parsing, key normalisation, run ids)
* ``sources``    readers for landed feeds, ad-report CSV lines, listings and storage events
* ``operators``  table operators (cleaning, lookups, quality, metrics, merges, file checks, ledger)
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``sinks``      idempotent writers for silver, curated, quarantine and gold tables
* ``streaming``  Structured Streaming versions of the arrival, ledger and ad jobs
"""

__all__ = ["config", "functions", "operators", "plans", "sinks", "sources", "streaming"]
