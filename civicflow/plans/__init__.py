"""End-to-end jobs, one subpackage per family.

Each job has a pure form (DataFrames in, DataFrame out) and a runner taking
``(spark, tables)`` where ``tables`` is a folder holding one Parquet file per
input table. Where a job has a reference SQL statement that states its
result, the statement sits beside the code as ``<job>.sql``; it is written
for DuckDB with the input tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of the reference SQL ``name`` kept in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
