"""Every query with a ``*_SQL`` statement matches DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from personae.plans import first_visit, identity_labels, insights, profile_export, tag_weighting
from tests.rows import diff, duckdb_rows, spark_rows

MODULES = (tag_weighting, first_visit, profile_export, identity_labels, insights)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                yield pytest.param(fn, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_matches_sql(spark, data_root, table_set, query, sql):
    root = os.path.join(data_root, table_set)
    got, want = spark_rows(query(spark, root)), duckdb_rows(root, sql)
    assert got == want, diff(got, want)


def test_refresh_equals_ranking(spark, sf001):
    got = spark_rows(tag_weighting.tag_weight_refresh(spark, sf001))
    assert got == duckdb_rows(sf001, tag_weighting.RANK_USER_TAGS_SQL)
