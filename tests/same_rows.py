"""Comparing results row by row, whatever their order."""

import datetime as dt
import math

import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "null"
        if math.isinf(v):
            return str(v)
        r = round(v, 6) + 0.0
        return str(int(r)) if r == int(r) and abs(r) < 1e15 else repr(r)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        t = pd.Timestamp(v)
        if t.tz is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, dict):
        return str({k: _value(x) for k, x in sorted(v.items())})
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return str(tuple(_value(x) for x in v))
    if hasattr(v, "item"):
        return _value(v.item())
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as sorted strings, with floats rounded and nulls unified, for comparing results."""
    out = df.copy().astype(object)
    for c in out.columns:
        out[c] = out[c].map(_value)
    return out.astype(str).sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = canonical(got), canonical(expected)
    assert len(g) == len(e)
    diff = g.merge(e, how="outer", indicator=True)
    assert (diff["_merge"] == "both").all(), diff[diff["_merge"] != "both"].head(10).to_string()
