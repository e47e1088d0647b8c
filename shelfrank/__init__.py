"""shelfrank: an item-to-item co-occurrence recommender built on Spark DataFrames.

Entries of public book lists are grouped by list, books that share a list are
related through a preference-weighted co-occurrence matrix, and the matrix is
scored against the chosen (seed) books of one or many profiles to give ranked,
named top-k recommendations.

Subpackages:

* ``functions`` -- column expressions: strict number parsing, field splitting,
  number-to-text formats.
* ``sources``   -- readers and writers: tables, raw export text, profile lines,
  stored vector/matrix/score text, the catalogue (files or JDBC), text sinks.
* ``operators`` -- DataFrame operators: entries, list vectors, item pairs, the
  co-occurrence matrix, scoring, ranking, reports, approximations, factors.
* ``plans``     -- whole jobs that chain operators, store stage outputs and
  can resume after a stop; one function per published job.
* ``streaming`` -- Structured Streaming versions of ingest, model refresh and
  recommendation refresh.
"""

__version__ = "0.1.0"
