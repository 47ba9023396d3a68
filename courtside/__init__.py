"""courtside: head-to-head outcome analytics on Spark.

Turns winner/loser game records into neutral labelled pairs, attaches each
side's seeding and regular-season form, makes exact and repeatable splits,
trains and cross-validates MLlib classifiers, evaluates them and scores
requested pairings, all as DataFrame plans.

Sub-packages:

* ``sources``   - declared schemas, table loading, CSV and versioned storage.
* ``functions`` - column expressions (seed numbers, matchup ids, venues).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs (dataset build, training, scoring, reports).
* ``streaming`` - Structured Streaming and incremental-merge jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
