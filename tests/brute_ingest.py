"""A plain-Python statement of the ingest rules, used to check the Spark job.

It decodes each line with Python's json module, which accepts NaN and
repeated keys and rejects trailing text, and applies the column rules one
record at a time.
"""

from __future__ import annotations

import json
import math

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _truthy(v):
    return bool(v)


def _clean(v):
    if not v:
        return ""
    if isinstance(v, bool):
        text = "True"
    elif isinstance(v, str):
        text = v
    else:
        text = json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return text.replace("\n", " ").replace("\r", " ").replace("\t", " ").strip()


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) or math.isinf(v) else int(v)
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            try:
                f = float(v)
            except ValueError:
                return None
            return None if math.isnan(f) or math.isinf(f) else int(f)
    return None


def _real(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def decode(line):
    """(reason, record): reason is None for an accepted line."""
    try:
        item = json.loads(line)
    except ValueError:
        return "invalid_json", None
    if not isinstance(item, dict):
        return "not_object", None
    price = item.get("price_u")
    if price and not isinstance(price, (int, float)):
        return "bad_price", None
    colors = item.get("colors")
    if isinstance(colors, list) and not all(isinstance(c, str) for c in colors):
        return "bad_colors", None
    return None, item


def product(item):
    sku = item.get("nm_id") or item.get("id")
    price = item.get("price_u")
    colors = item.get("colors")

    def metric(key, conv):
        if key not in item:
            return conv(0)
        v = item[key]
        return None if v is None else conv(v)

    return (
        _integer(sku) if sku is not None else None,
        _clean(item.get("subj_name") or item.get("subjectName")),
        _clean(item.get("imt_name") or item.get("name")),
        _clean(item.get("description", "")),
        _clean(item.get("brand_name") or item.get("brand")),
        float(price) / 100 if price else 0.0,
        metric("rating", _real),
        metric("feedbacks", _integer),
        _clean(", ".join(colors)) if isinstance(colors, list) else "",
    )
