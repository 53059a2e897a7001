"""Validity of raw message payloads and the typed event schema.

Validation runs in the JVM for nearly every message. Spark's strict parser (``try_parse_json``)
accepts a text when it *begins* with a valid JSON value; the text is certainly one JSON value
when, in addition, ``[text]`` counts exactly one array element and ``[text,0]`` exactly two
(``json_array_length`` only tokenizes). Any non-blank text after the first value either breaks
the wrapped parse or changes one of the counts. Payloads the strict parser refuses are either
invalid or valid JSON the parser is stricter about (repeated member names); only those rare
payloads go to a vectorized Python check that applies RFC 8259 exactly.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.columns import _as_col

# Executors may not have this package installed; ship the Python check with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

# The 32 members of a page event, in record order, with their types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("_id", T.StringType()),
    ("time_stamp", T.StringType()),
    ("ip", T.StringType()),
    ("user_agent", T.StringType()),
    ("resolution", T.StringType()),
    ("user_id_db", T.StringType()),
    ("device_id", T.StringType()),
    ("api_version", T.StringType()),
    ("store_id", T.StringType()),
    ("local_time", T.StringType()),
    ("show_recommendation", T.BooleanType()),
    ("current_url", T.StringType()),
    ("referrer_url", T.StringType()),
    ("email_address", T.StringType()),
    ("recommendation", T.BooleanType()),
    ("utm_source", T.StringType()),
    ("collection", T.StringType()),
    ("product_id", T.StringType()),
    ("viewing_product_id", T.StringType()),
    ("cat_id", T.StringType()),
    ("collect_id", T.StringType()),
    ("option", T.StringType()),
    ("order_id", T.StringType()),
    ("recommendation_product_id", T.StringType()),
    ("recommendation_clicked_position", T.StringType()),
    ("utm_medium", T.StringType()),
    ("key_search", T.StringType()),
    ("price", T.StringType()),
    ("currency", T.StringType()),
    ("recommendation_product_position", T.IntegerType()),
    ("is_paypal", T.BooleanType()),
    ("cart_products", T.StringType()),
]

EVENT_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in EVENT_FIELDS])
EVENT_FIELD_NAMES = [name for name, _ in EVENT_FIELDS]


def _reject_constant(token: str) -> float:
    raise ValueError(f"non-standard JSON constant {token}")


def classify_payload(raw: bytes | None) -> str | None:
    """Reject reason of one payload under RFC 8259, or None when it is a JSON object."""
    if raw is None:
        return NULL_VALUE
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return NOT_UTF8
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NOT_JSON
    return None if isinstance(value, dict) else NOT_OBJECT


@F.pandas_udf(T.StringType())
def _classify_rare(values: pd.Series) -> pd.Series:
    """Exact check for payloads the JVM parser refused; others arrive as NULL and stay NULL."""
    return values.map(lambda v: None if v is None else classify_payload(v))


_ACCEPTED = "accepted"
_UNDECIDED = "undecided"


def precheck(value: Column | str) -> Column:
    """JVM-side verdict: a reject reason, 'accepted', or 'undecided' for the rare payloads the
    strict parser refuses but that may still be valid JSON (repeated member names)."""
    value = _as_col(value)
    text = value.cast("string")
    one_value = (F.try_parse_json(text).isNotNull()
                 & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                 & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(F.coalesce(one_value, F.lit(False)),
              F.when(text.rlike(r"^[ \t\r\n]*\{"), F.lit(_ACCEPTED)).otherwise(F.lit(NOT_OBJECT)))
        .otherwise(F.lit(_UNDECIDED))
    )


def with_reject_reason(df: DataFrame, value: str = "value", name: str = "reject_reason") -> DataFrame:
    """Adds ``name``: 'null_value', 'not_utf8', 'not_json' or 'not_object', or NULL when the value
    is one JSON object (surrounding white space and repeated member names allowed).

    Both steps are generator outputs: each is computed once per row, and a later filter on the
    reason is never pushed below them (where it would run the checks a second time).
    """
    checked = df.select("*", F.inline(F.array(F.struct(precheck(F.col(value)).alias("_pre")))))
    pre = F.col("_pre")
    rare = _classify_rare(F.when(pre == _UNDECIDED, F.col(value)))
    reason = (F.when(pre == _ACCEPTED, F.lit(None).cast("string"))
              .when(pre == _UNDECIDED, rare).otherwise(pre))
    return checked.select(*[F.col(f"`{c}`") for c in df.columns],
                          F.inline(F.array(F.struct(reason.alias(name)))))


def event_schema(fields: list[str] | None = None) -> T.StructType:
    """The event schema, or just the named fields of it, in record order."""
    if not fields:
        return EVENT_SCHEMA
    wanted = set(fields)
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted])


# A number token with a fraction or an exponent after ':', '[' or ','. Spark's JSON reader
# renders such numbers the Java way (1.7092513365E9) when a text field holds them; payloads
# that may contain one are decoded exactly instead. A member's colon follows its closing quote, so
# agents ("rv:109.0") and IPv6 addresses don't match. A match inside a string only costs speed.
# The pattern begins with a plain set of characters, as the search is much faster then.
_FRACTIONAL_NUMBER = r'[:\[,](?=[\s0-9-])(?<=["\s]:|[\[,])\s*+-?+[0-9]++[eE.]'


def text_value(value) -> str | None:
    """A decoded JSON value as text: strings as they are, anything else as compact JSON, null as None."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return text.encode("utf-8", "replace").decode("utf-8")  # half of a surrogate pair becomes "?"


def _field_value(value, kind):
    if value is None:
        return None
    if isinstance(kind, T.StringType):
        return text_value(value)
    if isinstance(kind, T.BooleanType):
        return value if isinstance(value, bool) else None
    return value if (type(value) is int and -2**31 <= value < 2**31) else None


def decode_payload(raw: bytes) -> dict:
    """The 32 event fields of one accepted payload, rendered as the event record defines them."""
    obj = json.loads(bytes(raw).decode("utf-8"))
    return {name: _field_value(obj.get(name), kind) for name, kind in EVENT_FIELDS}


EXACT_SCHEMA = T.StructType([T.StructField("reject_reason", T.StringType(), True), *EVENT_SCHEMA.fields])


@F.pandas_udf(EXACT_SCHEMA)
def _check_and_decode(values: pd.Series) -> pd.DataFrame:
    """Reject reason and, for an accepted payload, its 32 fields, decided exactly in Python for
    the rare payloads routed here; others arrive as NULL and give NULL."""
    rows = []
    for v in values:
        if v is None:
            rows.append({})
            continue
        reason = classify_payload(v)
        rows.append({"reject_reason": reason, **(decode_payload(v) if reason is None else {})})
    out = {"reject_reason": pd.Series([r.get("reject_reason") for r in rows], dtype=object)}
    for name, kind in EVENT_FIELDS:
        column = [r.get(name) for r in rows]
        if isinstance(kind, T.IntegerType):
            out[name] = pd.array(column, dtype="Int32")
        elif isinstance(kind, T.BooleanType):
            out[name] = pd.array(column, dtype="boolean")
        else:
            out[name] = pd.Series(column, dtype=object)
    return pd.DataFrame(out)


def with_decoded(df: DataFrame, fields: list[str] | None = None, value: str = "value") -> DataFrame:
    """Adds ``reject_reason`` and the event fields (all, or ``fields``) decoded from ``value``.

    The JVM decides and decodes nearly every payload. Payloads its strict parser refuses, and
    accepted ones holding fractional or exponent numbers, take one Arrow-batched Python pass that
    returns both the verdict and the exact fields. Both steps are generator outputs, so each runs
    once per row and later filters stay above them.
    """
    schema = event_schema(fields)
    pre, text = F.col("_pre"), F.col(value).cast("string")
    checked = df.select("*", F.inline(F.array(F.struct(
        precheck(F.col(value)).alias("_pre"), text.rlike(_FRACTIONAL_NUMBER).alias("_fraction")))))
    to_python = (pre == _UNDECIDED) | ((pre == _ACCEPTED) & F.col("_fraction"))
    exact = _check_and_decode(F.when(to_python, F.col(value)))
    reason = (F.when(pre == _ACCEPTED, F.lit(None).cast("string"))
              .when(pre == _UNDECIDED, exact.getField("reject_reason")).otherwise(pre))
    exact_struct = F.struct(*[exact.getField(f.name).alias(f.name) for f in schema.fields])
    event = F.when(reason.isNull(), F.when(to_python, exact_struct).otherwise(F.from_json(text, schema)))
    out = checked.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(F.struct(
        reason.alias("reject_reason"), event.alias("_event")))))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], "reject_reason",
                      *[F.col("_event").getField(f.name).alias(f.name) for f in schema.fields])
