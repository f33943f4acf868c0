"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib
import os

import pytest

from balancete.operators import sql as reference_sql
from tests.compare import assert_same_rows
from tests.duck import connect

MODULES = [
    "balancete.operators.analytics",
    "balancete.operators.audits",
    "balancete.operators.ledger",
    "balancete.operators.lookups",
    "balancete.operators.quality",
    "balancete.operators.registry",
    "balancete.operators.summary",
    "balancete.operators.warehouse",
    "balancete.sources.archives",
    "balancete.sources.html",
    "balancete.sources.manifest",
]


def _job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), f"run_{name}", None)
        if fn is not None:
            return fn
    return None


CASES = [n for n in reference_sql.names() if _job(n) is not None]
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    actual = _job(name)(spark, tables).collect()
    expected = connect(tables).execute(reference_sql.load(name)).fetchall()
    assert_same_rows(actual, expected, f"{name}@{folder}")
