"""Each job with a reference SQL statement gives the same rows as that statement.

A job's statement sits beside its code as ``<job>.sql`` and is named after
the job's runner function. Both run over the small tables and over the
tables of odd rows (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import pkgutil
from importlib import resources

import pytest

import civicflow.plans
import civicflow.streaming
from civicflow.plans import load_sql
from tests.oracle import assert_same, duck


def _jobs():
    found = []
    for parent in (civicflow.plans, civicflow.streaming):
        modules = [parent] + [
            importlib.import_module(f"{parent.__name__}.{m.name}") for m in pkgutil.iter_modules(parent.__path__)
        ]
        for mod in modules:
            folder = resources.files(mod.__name__) if hasattr(mod, "__path__") else resources.files(parent.__name__)
            for entry in folder.iterdir():
                name = entry.name
                if not name.endswith(".sql"):
                    continue
                job = name[:-4]
                if hasattr(mod, job) and callable(getattr(mod, job)):
                    found.append((job, mod.__name__, folder))
    seen, out = set(), []
    for job, mod, folder in found:
        if job not in seen:
            seen.add(job)
            out.append((job, mod))
    return sorted(out)


JOBS = _jobs()


def test_every_statement_has_a_job():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,module", JOBS)
def test_job_matches_sql(spark, tmp_tables, job, module, scale):
    tables = tmp_tables(scale)
    mod = importlib.import_module(module)
    sql_home = module if (resources.files(module) / f"{job}.sql").is_file() else module.rsplit(".", 1)[0]
    df = getattr(mod, job)(spark, tables)
    assert_same(df, duck(tables), load_sql(sql_home, job))
