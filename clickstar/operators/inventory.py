"""The fields that JSON documents carry, at any depth."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.payload import EVENT_FIELD_NAMES, text_value

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def fields_of(document: str) -> set[tuple[str, str]]:
    """(path, type) of every value inside a JSON object; elements of an array share a path that ends in ``[]``."""
    found: set[tuple[str, str]] = set()
    inside = [("", json.loads(document, parse_int=float))]
    while inside:
        path, value = inside.pop()
        below = [(path + text_value(name), v) for name, v in value.items()] if isinstance(value, dict) else [(path[:-1] + "[]", v) for v in value]
        found.update((name, KINDS[type(v)]) for name, v in below)
        inside.extend((f"{name}.", v) for name, v in below if isinstance(v, (dict, list)))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fields of each batch of documents, counted before anything is shuffled."""
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for document, sent in zip(batch["document"], batch["sent"]):
            for field in fields_of(document):
                count = counts.setdefault(field, [0, sent, sent])
                count[:] = count[0] + 1, min(count[1], sent), max(count[2], sent)
        rows = [(path, kind, *count) for (path, kind), count in counts.items()]
        yield pd.DataFrame(rows, columns=["path", "json_type", "documents", "first", "last"])


def field_inventory(documents: DataFrame) -> DataFrame:
    """Every field of ``documents`` (document, timestamp) by path and type: how many documents have it, when it
    was first and last sent, and whether the event record knows it."""
    counts = documents.select("document", F.unix_micros("timestamp").alias("sent")).mapInPandas(
        _count_fields, "path string, json_type string, documents long, first long, last long")
    top = F.regexp_extract("path", r"^[^.\[]*", 0)
    return counts.groupBy("path", "json_type").agg(
        F.sum("documents").alias("documents"), F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts")).withColumn("known", top.isin(EVENT_FIELD_NAMES))
