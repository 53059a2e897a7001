"""Forgetting visitors: which documents belong to them, and an archive without those."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.payload import with_decoded
from clickstar.operators.decode import KEY_COLUMNS
from clickstar.operators.identities import IDENTITY_FIELDS, address_key, known, visitor_identities
from clickstar.session import shared_root
from clickstar.sources.tables import small_side

#: How each identity field of an event is compared.
COMPARED = {"device_id": known, "user_id_db": known, "email_address": address_key}


def belongings(events: DataFrame, requests: DataFrame) -> DataFrame:
    """(field, value): every device, account and address that the requests cover.

    ``requests`` holds the accounts (user_id_db) to forget. A request covers the account itself, all
    devices of every visitor that used it, and each account and address seen on those devices.
    """
    shared_root(events.sparkSession)
    seen = events.select(*[compare(F.col(name)).alias(name) for name, compare in COMPARED.items()]).distinct().checkpoint()
    asked = requests.select("user_id_db").where("user_id_db != ''").distinct().checkpoint()
    visitors = visitor_identities(seen).select("device_id", "visitor_id").checkpoint()
    users = seen.join(small_side(asked), "user_id_db", "left_semi").select("device_id").distinct()
    gone = visitors.join(users, "device_id", "left_semi").select("visitor_id").distinct()
    devices = visitors.join(gone, "visitor_id", "left_semi").select("device_id").checkpoint()
    found = seen.join(small_side(devices), "device_id", "left_semi").unionByName(asked, allowMissingColumns=True)
    return found.select(_values()).where("value IS NOT NULL").distinct()


def _values():
    return F.inline(F.array(*[F.struct(F.lit(name).alias("field"), compare(F.col(name)).alias("value")) for name, compare in COMPARED.items()]))


def covered_messages(events: DataFrame, covered: DataFrame) -> DataFrame:
    """Topic, partition and offset of the ``events`` that carry any of the ``covered`` values."""
    values = events.select(*KEY_COLUMNS, _values()).where("value IS NOT NULL")
    return values.join(small_side(covered), ["field", "value"], "left_semi").select(*KEY_COLUMNS).distinct()


def without_covered(archive: DataFrame, covered: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """The documents of ``archive`` (doc_id, document, ...) that carry none of the ``covered`` values.

    Only ids and identity values are compared; the documents themselves take part in one join at most.
    ``events`` holds the decoded identity fields of the archived messages by topic, partition and offset;
    without it, the documents are decoded. Only the few events with a covered value are joined with the archive.
    """
    shared_root(archive.sparkSession)
    covered = covered.checkpoint()
    if events is None:
        decoded = with_decoded(archive.select("doc_id", F.col("document").cast("binary").alias("value")), IDENTITY_FIELDS)
        values = decoded.select("doc_id", _values()).where("value IS NOT NULL")
        found = values.join(small_side(covered), ["field", "value"], "left_semi")
    else:
        found = archive.select("doc_id", *KEY_COLUMNS).join(small_side(covered_messages(events, covered).checkpoint()), KEY_COLUMNS)
    erased = found.select("doc_id").distinct().checkpoint()
    return archive.join(small_side(erased), "doc_id", "left_anti").select(*archive.columns)
