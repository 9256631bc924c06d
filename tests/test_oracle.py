"""Every query that has expected-result SQL gives the SQL's rows, on the small and the odd tables."""

import pytest

from linework.plans.catalog import batch_queries
from linework.plans.oracle import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows

# Results too large to compare row by row in Python at these scales are compared in size
# and checked row by row in the property tests instead.
LARGE = {"row_dot_products", "word_cooccurrence"}

NAMES = sorted(set(oracle_queries()) & set(batch_queries()) - LARGE)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    got = spark_rows(batch_queries()[name](spark, tables))
    want = duck_rows(duck(tables), oracle_queries()[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(LARGE))
def test_large_query_matches_sql_in_size(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    df = batch_queries()[name](spark, tables)
    value = df.columns[-1]
    got = df.selectExpr("count(*)", f"sum({value})").first()
    want = duck(tables).execute(
        f"SELECT count(*), sum({value}) FROM ({oracle_queries()[name]})").fetchall()[0]
    assert (got[0], got[1]) == (want[0], want[1])
