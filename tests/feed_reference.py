"""Plain-Python statement of the feed rules, used to check the Spark parsers row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})$")
COMPACT = re.compile(r"^(\d{4})(\d{2})(\d{2}) (\d{1,2}):(\d{1,2})$")


def parse_ts(text):
    if not isinstance(text, str):
        return None
    for pat in (ISO, COMPACT):
        m = pat.match(text)
        if m:
            parts = [int(x) for x in m.groups()] + [0] * (6 - len(m.groups()))
            try:
                return dt.datetime(*parts)
            except ValueError:
                return None
    return None


def load(payload):
    if payload is None or not payload.strip():
        return None
    s = payload.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def heading(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return 0


def train_rows(payload, collected_at, routes=("Red", "Brn", "P")):
    doc = load(payload)
    ctatt = doc.get("ctatt") if doc else None
    eta = ctatt.get("eta") if isinstance(ctatt, dict) else None
    if not isinstance(eta, list):
        return []
    out = []
    for e in eta:
        if not isinstance(e, dict):
            continue
        route = text(e["rt"]) if "rt" in e else ""
        if routes and route not in routes:
            continue
        out.append((text(e.get("rn")), route, text(e.get("stpId")), text(e.get("staId")),
                    text(e.get("staNm")), text(e.get("stpDe")), text(e.get("destSt")),
                    text(e.get("destNm")), text(e.get("trDr")), parse_ts(text(e.get("arrT"))),
                    parse_ts(text(e.get("prdt"))), text(e.get("isDly")) == "1",
                    text(e.get("isSch")) == "1", text(e.get("isFlt")) == "1",
                    heading(e.get("heading")), collected_at))
    return out


def bus_rows(payload, collected_at):
    doc = load(payload)
    resp = doc.get("bustime-response") if doc else None
    prd = resp.get("prd") if isinstance(resp, dict) else None
    if not isinstance(prd, list):
        return []
    out = []
    for p in prd:
        if not isinstance(p, dict):
            continue
        dly = p["dly"] if "dly" in p else False
        if isinstance(dly, str):
            dly = {"true": True, "false": False}.get(dly.strip().lower())
        typ = text(p["typ"]) if "typ" in p else "A"
        out.append((text(p.get("vid")), text(p.get("rt")), text(p.get("rtdir")), text(p.get("stpid")),
                    text(p.get("stpnm")), text(p.get("des")), parse_ts(text(p.get("prdtm"))),
                    parse_ts(text(p.get("tmstmp"))), dly, typ, collected_at))
    return out
