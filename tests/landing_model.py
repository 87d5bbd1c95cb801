"""Plain-Python statement of the landed-line rules, used as a brute-force check."""

from __future__ import annotations

import json
from decimal import Decimal

REQUIRED = ["timestamp", "store", "employee", "customer", "lines", "total_amount"]


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x) -> bool:
    return isinstance(x, int | float | Decimal) and not isinstance(x, bool)


def shape_reasons(value: str) -> list[str]:
    try:
        d = json.loads(value, parse_float=Decimal)
    except ValueError:
        return ["bad_json"]
    if not isinstance(d, dict):
        return ["bad_json"]
    out = []
    if d.get("timestamp") is None:
        out.append("missing:timestamp")
    for parent, kids in [("store", ["name"]), ("employee", ["first_name", "last_name"])]:
        o = d.get(parent)
        if o is None:
            out.append(f"missing:{parent}")
        else:
            for k in kids:
                if not isinstance(o, dict) or o.get(k) is None:
                    out.append(f"missing:{parent}.{k}")
    c = d.get("customer")
    if c is None:
        out.append("missing:customer")
    elif not isinstance(c, dict) or c.get("email") is None:
        out.append("missing:customer.email")
    if d.get("lines") is None:
        out.append("missing:lines")
    if d.get("total_amount") is None:
        out.append("missing:total_amount")
    ts = d.get("timestamp")
    if ts is not None and not (
        isinstance(ts, str) or (isinstance(ts, dict) and isinstance(ts.get("$date"), str))
    ):
        out.append("bad_type:timestamp")
    lines = d.get("lines")
    if lines is not None and not isinstance(lines, list):
        out.append("bad_type:lines")
    if isinstance(lines, list):
        elems = [e for e in lines if isinstance(e, dict)]
        if any(e.get("quantity") is not None and not _is_int(e["quantity"]) for e in elems):
            out.append("bad_type:lines.quantity")
        prices = [e["product"].get("price") for e in elems if isinstance(e.get("product"), dict)]
        if any(p is not None and not _is_num(p) for p in prices):
            out.append("bad_type:lines.price")
        if any(e.get("line_total") is not None and not _is_num(e["line_total"]) for e in elems):
            out.append("bad_type:lines.line_total")
    return out


def _fits(x, precision: int, scale: int) -> bool:
    q = Decimal(str(x)).quantize(Decimal(1).scaleb(-scale))
    return len(q.as_tuple().digits) - (-q.as_tuple().exponent) <= precision - scale


def accepted(value: str) -> bool:
    if shape_reasons(value):
        return False
    d = json.loads(value, parse_float=Decimal)
    for e in d["lines"]:
        if not isinstance(e, dict):
            continue
        p = e.get("product", {}).get("price") if isinstance(e.get("product"), dict) else None
        if p is not None and not _fits(p, 10, 2):
            return False
        if e.get("line_total") is not None and not _fits(e["line_total"], 12, 2):
            return False
    if not _fits(d["total_amount"], 12, 2):
        return False
    ts = d["timestamp"]
    text = ts["$date"].replace("Z", "") if isinstance(ts, dict) else ts
    from datetime import datetime

    try:
        datetime.fromisoformat(text.strip())
    except ValueError:
        return False
    return True
