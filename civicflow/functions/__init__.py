"""Column expressions: everything here maps a ``Column`` to a ``Column``.

They are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; the only Python evaluated per row is the HTML
link extractor in :mod:`civicflow.functions.html`.
"""
