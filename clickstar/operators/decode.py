"""Message validation and typed decoding (one output row per input message)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions import payload

KEY_COLUMNS = ["topic", "partition", "offset"]


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (NULL for an accepted JSON object) to message envelopes."""
    return payload.with_reject_reason(messages, "value", "reject_reason")


def validate_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and reject_reason for every message."""
    return with_reject_reason(messages.select(*KEY_COLUMNS, "value")).select(*KEY_COLUMNS, "reject_reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The messages an archive refuses, with the reason and the original bytes."""
    return (with_reject_reason(messages.select(*KEY_COLUMNS, "value"))
            .where(F.col("reject_reason").isNotNull())
            .select(*KEY_COLUMNS, "reject_reason", "value"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = (),
                    fields: list[str] | None = None) -> DataFrame:
    """One row per message: topic, partition, offset, any ``keep`` envelope columns, then the
    event fields (all 32 by default, or just ``fields``, in record order as given). Bad messages
    give all-NULL fields. Each payload is checked and parsed once (see payload.with_decoded)."""
    names = fields or payload.EVENT_FIELD_NAMES
    extra = [c for c in keep if c not in KEY_COLUMNS]
    inputs = list(dict.fromkeys([*KEY_COLUMNS, *extra, "value"]))
    decoded = payload.with_decoded(messages.select(*inputs), names)
    return decoded.select(*KEY_COLUMNS, *extra, *names)
