"""Comparing a Spark result with an independently computed result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pandas as pd


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "item") and not isinstance(value, (str, list, dict)):
        return _norm(value.item(), json_text)
    if json_text and isinstance(value, str) and value != "":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str], json_columns=()) -> Counter:
    pdf = pdf[columns].astype(object).where(pd.notna(pdf[columns]), None)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, c in json_columns) for v, c in zip(rec, columns))] += 1
    return out


def sql_frame(con, sql: str) -> pd.DataFrame:
    """Run a DuckDB statement of a job's result, keeping DATE values as dates."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def assert_same_rows(spark_df, ref: pd.DataFrame, json_columns=(), max_show: int = 8) -> None:
    columns = list(spark_df.columns)
    assert list(ref.columns) == columns, f"columns differ: {columns} vs {list(ref.columns)}"
    got = rows_of(spark_df.toPandas(), columns, json_columns)
    want = rows_of(ref, columns, json_columns)
    if got != want:
        extra = list((got - want).items())[:max_show]
        missing = list((want - got).items())[:max_show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
