"""IP address text to an order-preserving key, in built-in Spark expressions.

An address becomes ``'4'`` + 8 lower-case hex digits (IPv4, including IPv4-mapped IPv6) or
``'6'`` + 32 hex digits (IPv6). Within a family, string order is address order, so range tests
are plain string comparisons, and keys of different families never compare inside one range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.columns import _as_col

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_HEX_GROUP = r"^[0-9a-f]{1,4}\z"
# Prefix of IPv4-mapped IPv6 addresses (::ffff:0:0/96) as 24 hex digits.
_MAPPED_PREFIX = "00000000000000000000ffff"

IPV4_HEX_DIGITS = 8
IPV6_HEX_DIGITS = 32


def let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body`` on it.

    Built Column trees copy a shared subexpression at every use; binding it through a one-element
    ``transform`` keeps the expression small and computes the value once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _ipv4_hex(text: Column) -> Column:
    """8 hex digits of a dotted-decimal IPv4 text, assumed valid."""
    octets = [F.split_part(text, F.lit("."), F.lit(i)).cast("bigint") for i in range(1, 5)]
    number = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.lpad(F.lower(F.hex(number)), IPV4_HEX_DIGITS, "0")


def _groups_of(side: Column) -> Column:
    return F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":", -1))


def _ipv6_from_groups(parts: Column, halves: Column) -> Column:
    left, right = halves.getField("l"), halves.getField("r")
    has_gap = F.size(parts) == 2
    explicit = F.size(left) + F.size(right)
    groups = F.when(has_gap, F.concat(left, F.array_repeat(F.lit("0"), F.lit(8) - explicit), right)) \
        .otherwise(left)
    valid = (
        (F.size(parts) <= 2)
        & F.when(has_gap, explicit <= 7).otherwise(explicit == 8)
        & F.forall(F.concat(left, right), lambda g: g.rlike(_HEX_GROUP))
    )
    return F.when(valid, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))


def _ipv6_from_text(s2: Column) -> Column:
    def on_parts(parts: Column) -> Column:
        has_gap = F.size(parts) == 2
        halves = F.struct(
            _groups_of(F.element_at(parts, 1)).alias("l"),
            F.when(has_gap, _groups_of(F.element_at(parts, 2))).otherwise(
                F.array().cast("array<string>")).alias("r"))
        return let(halves, lambda h: _ipv6_from_groups(parts, h))

    return F.when(s2.rlike(r"^[0-9a-f:]+\z"), let(F.split(s2, "::", -1), on_parts))


def _ipv6_hex(text: Column) -> Column:
    """32 hex digits of an IPv6 text, or NULL when it is not valid RFC 4291 text."""
    def on_lower(s: Column) -> Column:
        def on_tail(tail: Column) -> Column:
            # A trailing dotted IPv4 part stands for the last two groups.
            head = F.regexp_replace(s, r"[^:]*$", "")

            def on_v4(v4: Column) -> Column:
                joined = F.concat(head, F.substring(v4, 1, 4), F.lit(":"), F.substring(v4, 5, 4))
                return F.when(F.instr(tail, ".") > 0, F.when(v4.isNotNull(), joined)).otherwise(s)

            return let(F.when(tail.rlike(_IPV4), _ipv4_hex(tail)), on_v4)

        s2 = let(F.regexp_extract(s, r":([^:]*)$", 1), on_tail)
        return let(s2, _ipv6_from_text)

    return let(F.lower(text), on_lower)


def ip_key(text: Column | str) -> Column:
    """Family-tagged hex key of an address text, or NULL when the text is not a valid address.

    Valid: IPv4 dotted decimal (four parts 0-255, no leading zeros) or IPv6 per RFC 4291 (any
    case, at most one '::', a trailing dotted IPv4 allowed), with nothing around them.
    """
    t = _as_col(text)

    def tag(v6: Column) -> Column:
        return (F.when(F.startswith(v6, F.lit(_MAPPED_PREFIX)), F.concat(F.lit("4"), F.substring(v6, 25, 8)))
                .otherwise(F.concat(F.lit("6"), v6)))

    return (
        F.when(t.rlike(_IPV4), F.concat(F.lit("4"), _ipv4_hex(t)))
        .when(F.instr(t, ":") > 0, let(_ipv6_hex(t), tag))
    )
