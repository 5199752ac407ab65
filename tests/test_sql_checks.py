"""Jobs compared with their DuckDB statements over the same tables."""

import math
import os

import duckdb
import pytest

from ordermill import jobs
from ordermill.operators import quality
from ordermill.sources import feed


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    sf = os.path.join(data_dir, "sf0.01")
    for t in ("order_lines", "order_files"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return c, sf


def _rows(rel_rows):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rel_rows)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("header_mismatch_files", quality.HEADER_MISMATCH_FILES_SQL),
        ("duplicate_lines", quality.DUPLICATE_LINES_SQL),
        ("resent_files", quality.RESENT_FILES_SQL),
        ("scan_order_lines", feed.SCAN_ORDER_LINES_SQL),
    ],
)
def test_matches_sql(spark, con, name, sql):
    c, sf = con
    want = _rows(c.execute(sql).fetchall())
    got = _rows([tuple(r) for r in getattr(jobs, name)(spark, sf).collect()])
    assert got == want
