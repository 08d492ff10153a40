"""Every query with reference SQL matches it on the generated tables and on the odd-row copy."""

import pytest

from carelake.operators.oracles import reference_sql
from carelake.plans import jobs

from .helpers import assert_same_rows, duck_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = jobs.JOBS[name](spark, root)
    sql = SQL[name]
    ordered = "ORDER BY" in sql.upper().rsplit(")", 1)[-1]
    assert_same_rows(spark_rows(df), duck_rows(sql, root), ordered=ordered)
