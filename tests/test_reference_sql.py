"""Every query with reference SQL returns exactly the SQL's rows on the dataset folders."""

from __future__ import annotations

import os

import pytest

from lodgeguard.plans import queries
from lodgeguard.plans.reference_sql import reference_sql, reference_sql_names
from tests import compare


def folders(root: str) -> list[str]:
    candidates = [f"{root}/sf0.01", f"{root}/odd"]
    return [c for c in candidates if os.path.exists(f"{c}/bookings.parquet")]


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_equals_reference_sql(spark, data_root, name):
    for folder in folders(data_root):
        result = getattr(queries, name)(spark, folder)
        assert compare.diff(result, folder, reference_sql(name)) == "", f"{name} on {folder}"
