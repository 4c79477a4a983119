"""kindling: batch, streaming, graph, ML and text jobs for a code-generation
service, written as PySpark DataFrame plans.

Subpackages:

* ``sources``   – table, CSV, LIBSVM, whole-file and Parquet readers and writers.
* ``functions`` – reusable Column expressions (Unicode strip, integer text
  validation, JSON reply parsing, code-block extraction).
* ``operators`` – table-to-table building blocks (tokenize, ordered
  concatenation, selected-first ordering, graph, ML, sketches, Python functions).
* ``plans``     – the named jobs, each a function of ``(spark, root)`` where
  ``root`` is a folder holding one Parquet file per input table.
* ``streaming`` – Structured Streaming jobs over file sources with saved progress.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
