"""Newest-version resolution: latest stamp wins, null is oldest, ties go to the
row that is largest column by column."""

import datetime as dt

from supplyscope.operators.versions import latest_version

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)


def test_latest_version_rules(spark):
    # Made-up versioned rows for the test.
    rows = [
        ("a", "old", T1), ("a", "new", T2),            # later stamp wins
        ("b", "stamped", T1), ("b", "unstamped", None),  # null stamp is oldest
        ("c", "apple", T2), ("c", "pear", T2),          # tie: larger row wins
        ("d", "x", None), ("d", "y", None),             # all null: larger row wins
        ("e", "same", T1), ("e", "same", T1),           # exact repeat collapses
        ("f", None, T1), ("f", "text", T1),             # null field is smallest in the tie
    ]
    df = spark.createDataFrame(rows, "id string, v string, updated_at timestamp_ntz")
    got = {r["id"]: r["v"] for r in latest_version(df, "id").collect()}
    assert got == {"a": "new", "b": "stamped", "c": "pear", "d": "y", "e": "same", "f": "text"}
    assert latest_version(df, "id").columns == df.columns
