"""taxflow: batch jobs over landed US tax-payment lines, built on Spark DataFrames.

Subpackages:
- `functions`: column expressions (splitting, blank tests, strict integers, hashes, draws).
- `sources`: readers of landed tables and text files, and the text sinks.
- `operators`: DataFrame-to-DataFrame steps (cleaning, enrichment, sorting, measures, reports,
  checks, generation, landing analytics).
- `plans`: whole jobs bound to a data folder, each `(spark, folder) -> DataFrame`.
- `streaming`: the incremental forms of enrichment and its running totals.
"""

__version__ = "0.1.0"
