"""A brute-force, row-at-a-time model of the event semantics in plain Python, used only to check
the Spark jobs on small tables. It shares no code with the library."""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import json
import re

FIELDS = [
    ("_id", "s"), ("time_stamp", "s"), ("ip", "s"), ("user_agent", "s"), ("resolution", "s"),
    ("user_id_db", "s"), ("device_id", "s"), ("api_version", "s"), ("store_id", "s"), ("local_time", "s"),
    ("show_recommendation", "b"), ("current_url", "s"), ("referrer_url", "s"), ("email_address", "s"),
    ("recommendation", "b"), ("utm_source", "s"), ("collection", "s"), ("product_id", "s"),
    ("viewing_product_id", "s"), ("cat_id", "s"), ("collect_id", "s"), ("option", "s"), ("order_id", "s"),
    ("recommendation_product_id", "s"), ("recommendation_clicked_position", "s"), ("utm_medium", "s"),
    ("key_search", "s"), ("price", "s"), ("currency", "s"), ("recommendation_product_position", "i"),
    ("is_paypal", "b"), ("cart_products", "s"),
]
PRODUCT_TYPES = {"view_product_detail", "select_product_option", "select_product_option_quality",
                 "product_detail_recommendation_visible", "product_detail_recommendation_noticed",
                 "product_detail_recommendation_clicked"}
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WS = " \t\n\r\f\v"


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def reason(value):
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    return None if isinstance(obj, dict) else "not_object"


def decode(value) -> dict:
    out = {name: None for name, _ in FIELDS}
    if reason(value) is not None:
        return out
    obj = json.loads(bytes(value).decode("utf-8"))
    for name, kind in FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        if kind == "s":
            out[name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        elif kind == "b":
            out[name] = v if isinstance(v, bool) else None
        elif kind == "i":
            out[name] = v if (type(v) is int and -2**31 <= v < 2**31) else None
    return out


def lenient(text, bits=32):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?)([0-9]*)(?:\.([0-9]*))?[ \t\n\r\f\v]*", text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    n = int(m.group(2) or "0") * (-1 if m.group(1) == "-" else 1)
    return n if -2 ** (bits - 1) <= n < 2 ** (bits - 1) else None


def address(text):
    if not text or "%" in text or text != text.strip():
        return None
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return None
    if a.version == 6 and a.ipv4_mapped:
        a = a.ipv4_mapped
    return (a.version, int(a))


class Ranges:
    def __init__(self, rows):
        self.rows = []
        for r in rows:
            lo, hi = address(r["ip_from"]), address(r["ip_to"])
            self.rows.append((lo[0], lo[1], hi[1], r["country"], r["region"], r["city"]))

    def place(self, ip):
        a = address(ip)
        hit = None
        if a is not None:
            for fam, lo, hi, country, region, city in self.rows:
                if fam == a[0] and lo <= a[1] <= hi:
                    hit = (country, region, city)
                    break
        fix = lambda v: "Unknown" if not v else v
        if hit is None:
            return ("Unknown", "Unknown", "Unknown")
        return tuple(fix(v) for v in hit)


class Rules:
    def __init__(self, rows):
        self.by_kind = {}
        for r in sorted(rows, key=lambda r: (r["kind"], r["priority"])):
            self.by_kind.setdefault(r["kind"], []).append((re.compile(r["pattern"]), r["family"]))

    def family(self, kind, agent):
        if not agent:
            return "Unknown"
        for pattern, fam in self.by_kind.get(kind, []):
            if pattern.search(agent):
                return "Unknown" if (not fam or fam.lower() == "other") else fam
        return "Unknown"


def origin(url):
    if not url:
        return None
    pieces = url.split("/")
    if len(pieces) >= 3 and pieces[0] and pieces[2]:
        return pieces[0] + "//" + pieces[2]
    return None


def local_parts(time_id):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", time_id)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def instant(time_stamp):
    n = lenient(time_stamp, 64)
    if n is None or not (-62135596800 <= n <= 253402300799):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)


def product_name(collection, url):
    if collection not in PRODUCT_TYPES:
        return "Unknown"
    if url is None:
        return None
    m = re.search(r"^(?:[^/]*/){3}(?:acme-)?(.*?)(?:-sku.*)?\.html", url)
    return m.group(1) if (m and m.group(1)) else "Unknown"


def enrich(e: dict, ranges: Ranges, rules: Rules) -> dict:
    store = lenient(e["store_id"])
    country, region, city = ranges.place(e["ip"])
    time_id = e["local_time"] if e["local_time"] else "Unknown"
    local = local_parts(time_id)
    ref = origin(e["referrer_url"])
    os_name, browser = rules.family("os", e["user_agent"]), rules.family("browser", e["user_agent"])
    pid = e["product_id"]
    return {
        "event_id": e["_id"], "collection": e["collection"], "store_id": store,
        "store_name": None if store is None else f"store_{store}",
        "referrer_name": ref, "referrer_id": md5(ref if ref is not None else "Unknown"),
        "country": country, "region": region, "city": city, "location_id": md5(f"{city}_{region}_{country}"),
        "os_name": os_name, "os_id": md5(os_name), "browser_name": browser, "browser_id": md5(browser),
        "time_id": time_id, "local_ts": local, "event_ts": instant(e["time_stamp"]),
        "year": local.year if local else None, "hour": local.hour if local else None,
        "quarter": (local.month - 1) // 3 + 1 if local else None, "month": local.month if local else None,
        "day": local.day if local else None,
        "week": local.isocalendar()[1] if local else None,
        "day_of_week": DAYS[local.weekday()] if local else None,
        "is_weekend": bool(local and local.weekday() >= 5),
        "product_id": pid if pid else "Unknown",
        "product_name": None if not pid else product_name(e["collection"], e["current_url"]),
        "product_ref": pid if pid else None,
    }


def first_copies(messages: list[dict]) -> list[dict]:
    best = {}
    for m in messages:
        key = m["_id"]
        if key is None:
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, m)
    return [m for _, m in best.values()]
