"""tablewright: clean, validate and compare tables with Spark.

The package is organised by what a job needs:

- ``functions``: ``Column -> Column`` builders (tokenizers, number readers, rule
  classifiers, label pickers). They compile to built-in Spark expressions.
- ``sources``: readers and writers (fixed-schema CSV, snapshots, commit logs,
  versioned tables).
- ``operators``: ``DataFrame -> DataFrame`` operators (filters, dense indexes,
  diffs, quality checks, profiles, statistics, clustering).
- ``plans``: whole jobs composed from the above, plus the command-line runner.
- ``streaming``: Structured Streaming versions of the survey jobs.
"""

__version__ = "0.1.0"
