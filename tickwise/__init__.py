"""tickwise: market price bars to labelled training sets and model reports, as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading stored bars, vendor extract lines, run logs and lineage tables;
                  parsing, merging and snapshot writing.
* ``functions`` - small column-expression helpers shared by many operators.
* ``operators`` - DataFrame -> DataFrame building blocks: row numbering and blocking,
                  indicators, smoothing, labels, scaling, selection, splits, quality
                  checks, profiles, drift, evaluation, models, lineage.
* ``plans``     - the named jobs that compose operators over the stored tables.
* ``streaming`` - Structured Streaming forms of ingestion and indicator upkeep.
"""

__all__ = ["config"]
