"""A plain-Python statement of the history merge rules, used to check the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

TRACKED = ("username", "display_name")


def _differs(a, b, null_safe):
    if null_safe:
        return a != b
    return a is not None and b is not None and a != b


def merge(dim: list[dict], staged: list[dict], as_of, null_safe=False, close_missing=False):
    """Rows are dicts without ids; returns the next history as a list of dicts."""
    values = defaultdict(set)
    for s in staged:
        if s["user_id"] is not None:
            values[s["user_id"]].add((s["username"], s["display_name"], s["created_at"]))
    clean = {u: v.pop() for u, v in values.items() if len(v) == 1}
    current = defaultdict(list)
    out = []
    for d in dim:
        d = dict(d)
        if d["is_current"] and d["user_id"] is not None:
            current[d["user_id"]].append(d)
            close = False
            if d["user_id"] in clean:
                un, dn, _ = clean[d["user_id"]]
                close = any(_differs(d[c], v, null_safe) for c, v in zip(TRACKED, (un, dn)))
                d["_changed"] = close
            elif close_missing and d["user_id"] not in values:
                close = True
            if close:
                d["to_date"], d["is_current"] = as_of, False
        out.append(d)
    for u, (un, dn, ca) in clean.items():
        curs = current.get(u, [])
        if not curs or any(c.get("_changed") for c in curs):
            out.append({"user_id": u, "username": un, "display_name": dn, "created_at": ca,
                        "from_date": as_of, "to_date": None, "is_current": True})
    for d in out:
        d.pop("_changed", None)
    return out
