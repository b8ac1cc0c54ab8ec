"""Every job with a ``*_SQL`` constant beside it equals that SQL run in DuckDB.

Run over the sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

import importlib
import pkgutil

import pytest

import lotbook.plans
from lotbook.testing import compare


def _pairs():
    out = []
    for info in pkgutil.iter_modules(lotbook.plans.__path__):
        mod = importlib.import_module(f"lotbook.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_equals_reference_sql(spark, data_root, job, sql, folder):
    tables_dir = f"{data_root}/{folder}"
    problems = compare(job(spark, tables_dir), sql, tables_dir)
    assert not problems, "\n".join(problems)
