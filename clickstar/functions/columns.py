"""Scalar transforms of event fields: lenient numbers, labels, hash keys, referrer origins and
product names taken from page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# The six event types whose page URL names the product being looked at.
PRODUCT_EVENT_TYPES = (
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
    "product_detail_recommendation_clicked",
)

VIEW_EVENT = "view_product_detail"

# Brand prefix that shop URLs put in front of a product slug.
DEFAULT_BRAND_PREFIX = "acme-"

# Optional ASCII white space, sign, digits, optional fraction, white space; and the same without digits
# before the fraction. Java's \s and \d are ASCII-only, which is what the lenient reading allows.
_LENIENT_NUMBER = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
_BARE_FRACTION = r"^\s*[+-]?\.\d+\s*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integral(c: Column | str, sql_type: str = "int") -> Column:
    """Read text as a whole number the way a non-ANSI cast would.

    Surrounding ASCII white space is ignored, a sign and leading zeros are allowed and a decimal
    fraction is truncated toward zero ('12.7' -> 12, '.5' -> 0, '5.' -> 5). Exponents, letters,
    inner spaces, empty text and values outside ``sql_type`` give NULL.
    """
    c = _as_col(c)
    whole = F.regexp_extract(c, _LENIENT_NUMBER, 1).try_cast(sql_type)
    return F.coalesce(whole, F.when(c.rlike(_BARE_FRACTION), F.lit(0).cast(sql_type)))


def lenient_int(c: Column | str) -> Column:
    return lenient_integral(c, "int")


def store_label(store_id: Column | str) -> Column:
    """'store_' plus the id in plain decimal; NULL for a NULL id."""
    return F.concat(F.lit("store_"), _as_col(store_id).cast("string"))


def blank_to_unknown(c: Column | str) -> Column:
    """NULL or empty text becomes 'Unknown'."""
    c = _as_col(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)


def hash_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes."""
    return F.md5(_as_col(c))


def nullable_hash_key(c: Column | str) -> Column:
    """MD5 of the text, or of 'Unknown' when it is NULL."""
    return F.md5(F.coalesce(_as_col(c), F.lit(UNKNOWN)))


def place_key(city: Column | str, region: Column | str, country: Column | str) -> Column:
    """MD5 of city, region and country joined by '_'."""
    return F.md5(F.concat_ws("_", _as_col(city), _as_col(region), _as_col(country)))


def referrer_origin(url: Column | str) -> Column:
    """Scheme and host of a referring URL: piece one, '//', piece three of the text split on '/'.

    NULL when either piece is missing or empty. Case, user info, port and a query glued to the
    host are kept ('HTTP://u@A.example.com:81/x' -> 'HTTP://u@A.example.com:81').
    """
    url = _as_col(url)
    first = F.split_part(url, F.lit("/"), F.lit(1))
    third = F.split_part(url, F.lit("/"), F.lit(3))
    return F.when((first != "") & (third != ""), F.concat(first, F.lit("//"), third))


def product_slug_pattern(brand_prefix: str = DEFAULT_BRAND_PREFIX) -> str:
    """The page-URL pattern whose first group is the product slug.

    Skips scheme and host (three '/'), an optional brand prefix, and stops at the first '-sku' or
    at '.html'. ``(?d)`` makes only '\\n' a line end, as in most other regex engines.
    """
    prefix = "".join("\\" + ch if not ch.isalnum() else ch for ch in brand_prefix)
    return r"(?d)^(?:[^/]*/){3}(?:" + prefix + r")?(.*?)(?:-sku.*)?\.html"


def product_name(collection: Column | str, url: Column | str,
                 brand_prefix: str = DEFAULT_BRAND_PREFIX) -> Column:
    """Name of the product an event looks at, read from its page URL.

    Product event types give the URL's slug, 'Unknown' when the URL has none, and NULL when the
    URL itself is NULL. Every other event type, NULL included, gives 'Unknown'.
    """
    collection, url = _as_col(collection), _as_col(url)
    slug = F.regexp_extract(url, product_slug_pattern(brand_prefix), 1)
    named = F.when(url.isNull(), F.lit(None).cast("string")).when(slug == "", F.lit(UNKNOWN)).otherwise(slug)
    return F.when(collection.isin(*PRODUCT_EVENT_TYPES), named).otherwise(F.lit(UNKNOWN))


def fact_product_id(product_id: Column | str) -> Column:
    """The fact's product key: the id, or 'Unknown' when NULL or empty."""
    return blank_to_unknown(product_id)
