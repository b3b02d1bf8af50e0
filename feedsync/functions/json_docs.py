"""Strict JSON reading of error-log lines and state documents.

Spark's JSON readers are lenient (single quotes, trailing text after the value), while
the files these come from are written and read by a strict parser.  Each line or
document is checked with Python's ``json`` module inside an Arrow-batched pandas UDF,
and the fields are returned as typed columns; all further work stays in the JVM.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

ERROR_FIELDS = ("timestamp", "type", "url", "detail")

ERROR_RECORD = StructType(
    [StructField("ok", BooleanType())] + [StructField(f, StringType()) for f in ERROR_FIELDS]
)

#: Half of a surrogate pair: JSON can escape one alone, but text in UTF-8 can't hold it.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _string_or_none(v):
    """A string with U+FFFD for each lone surrogate; None for any other value."""
    return LONE_SURROGATE.sub("\ufffd", v) if isinstance(v, str) else None


def _error_record(line):
    if line is None:
        return {"ok": False}
    try:
        obj = json.loads(line)
    except (ValueError, RecursionError):
        return {"ok": False}
    if not isinstance(obj, dict) or not all(isinstance(obj.get(f), str) for f in ERROR_FIELDS):
        return {"ok": False}
    return {"ok": True, **{f: _string_or_none(obj[f]) for f in ERROR_FIELDS}}


def _frame(rows: list[dict], string_cols, other_cols=()) -> pd.DataFrame:
    """Typed columns, so an all-null string column still converts to an Arrow string array."""
    data = {c: pd.Series([r.get(c) for r in rows], dtype=pd.StringDtype()) for c in string_cols}
    for c, dtype in other_cols:
        data[c] = pd.Series([r.get(c) for r in rows], dtype=dtype)
    return pd.DataFrame(data)


@F.pandas_udf(ERROR_RECORD)
def parse_error_line(lines: pd.Series) -> pd.DataFrame:
    """struct(ok, timestamp, type, url, detail) of a strict JSON error record."""
    rows = [_error_record(x) for x in lines]
    frame = _frame(rows, ERROR_FIELDS, [("ok", bool)])
    return frame[["ok", *ERROR_FIELDS]]


ENTRY = StructType(
    [StructField("key", StringType()), StructField("s3_key", StringType()), StructField("checksum", StringType())]
)
STATE_DOC = StructType(
    [
        StructField("reason", StringType()),  # null when the document loads
        StructField("entries", ArrayType(ENTRY)),
    ]
)


def _state_doc(kind, body):
    """(reason, entries) of one state document.

    reason: 'unreadable' (null body), 'invalid_json' (not strict JSON), 'not_object',
    'no_checksums' (a download state without an object under 'checksums').  A key
    repeated in one object keeps its last value, as ``json.loads`` does.
    """
    if body is None:
        return {"reason": "unreadable", "entries": None}
    try:
        obj = json.loads(body)
    except (ValueError, RecursionError):
        return {"reason": "invalid_json", "entries": None}
    if not isinstance(obj, dict):
        return {"reason": "not_object", "entries": None}
    if kind == "download_state":
        inner = obj.get("checksums")
        if not isinstance(inner, dict):
            return {"reason": "no_checksums", "entries": None}
        return {
            "reason": None,
            "entries": [{"key": _string_or_none(k), "s3_key": None, "checksum": _string_or_none(v)} for k, v in inner.items()],
        }
    entries = []
    for k, v in obj.items():
        if isinstance(v, dict):
            entries.append({"key": _string_or_none(k), "s3_key": _string_or_none(v.get("s3_key")), "checksum": _string_or_none(v.get("checksum"))})
        else:
            entries.append({"key": _string_or_none(k), "s3_key": None, "checksum": None})
    return {"reason": None, "entries": entries}


@F.pandas_udf(STATE_DOC)
def parse_state_doc(kinds: pd.Series, bodies: pd.Series) -> pd.DataFrame:
    """struct(reason, entries) of a raw state document of the given kind."""
    rows = [_state_doc(k, b) for k, b in zip(kinds, bodies)]
    return _frame(rows, ["reason"], [("entries", object)])
