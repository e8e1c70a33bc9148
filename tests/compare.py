"""Row-multiset comparison of a Spark result with expected rows, as plain Python values."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple


class Rows(NamedTuple):
    """Column names and rows; nulls are None and stay apart from NaN."""

    columns: list[str]
    values: list[tuple]

    def mapped(self, column: str, change: Callable) -> Rows:
        """The rows with ``change`` applied to every value of ``column``."""
        at = self.columns.index(column)
        return Rows(self.columns, [(*r[:at], change(r[at]), *r[at + 1 :]) for r in self.values])


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> Rows:
    result = con.execute(sql)
    return Rows([d[0] for d in result.description], result.fetchall())


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def multiset(rows: Iterable[tuple]) -> list[tuple]:
    """The rows with rounded numbers, in an order that depends on their values alone."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    assert actual.columns == expected.columns
    if ordered:
        a, e = ([tuple(_norm(v) for v in r) for r in rows.values] for rows in (actual, expected))
    else:
        a, e = multiset(actual.values), multiset(expected.values)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
