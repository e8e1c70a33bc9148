"""Running a job and the SQL that states its result, and comparing them."""

from __future__ import annotations

from tests.compare import assert_same_rows, spark_rows, sql_rows


def check(df, con, sql: str, ordered: bool = False) -> int:
    actual = spark_rows(df)
    assert_same_rows(actual, sql_rows(con, sql), ordered=ordered)
    return len(actual.values)
