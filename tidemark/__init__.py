"""tidemark: commerce analytics over change-data-capture logs, written as Spark jobs.

The package turns change logs of a web shop into current-state tables, answers
the shop's dashboard and BI questions, rebuilds replicated marts, and derives
dataset and column lineage, catalog entities and glossary tags as ordinary
DataFrames.

Layout:

* ``functions``  column expressions: decoders, rounding, URNs, clamps.
* ``sources``    readers and writers: change logs, connector records, BI dumps, JSON.
* ``operators``  reusable table operators: newest version per key, graph walks,
                 size-checked joins.
* ``plans``      the queries and batch jobs, one module per subject.
* ``streaming``  Structured Streaming jobs that keep state tables current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
