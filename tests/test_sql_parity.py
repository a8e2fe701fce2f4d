"""Every report that has SQL text gives the same rows in Spark and in DuckDB."""

import pytest

from compare import assert_same_rows, duck_for
from supplyscope.plans import sql_text
from supplyscope.queries import QUERIES

NAMES = [n for n in sql_text.available() if n in QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder):
    from conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    df = QUERIES[name](spark, data_dir)
    con = duck_for(data_dir)
    assert_same_rows(df, con.execute(sql_text.sql_for(name)))
