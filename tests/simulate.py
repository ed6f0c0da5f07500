"""Brute-force Python versions of the feed analyses and load sequence, for comparison."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb

END = "9999-12-31 00:00:00"


def canon(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse(doc):
    """(object or None, ceId or None, reason or None) of one record's text."""
    try:
        obj = json.loads(doc)
    except Exception:
        return None, None, "unparsable"
    if not isinstance(obj, dict):
        return None, None, "unparsable"
    key = obj.get("ceId")
    if key is None or isinstance(key, bool):
        return obj, None, "missing_key"
    return obj, int(key), None


def table(path: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{path}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def distinct_records(feed: list[dict]) -> dict[str, dict[int, dict]]:
    """file -> pos -> row, one row per (file, position)."""
    out: dict[str, dict[int, dict]] = defaultdict(dict)
    for r in feed:
        out[r["file_name"]].setdefault(r["pos"], r)
    return out


def file_order(feed: list[dict]) -> list[tuple[str, object]]:
    first = {}
    for r in feed:
        t = first.get(r["file_name"])
        first[r["file_name"]] = r["arrived_at"] if t is None else min(t, r["arrived_at"])
    return sorted(first.items(), key=lambda kv: (kv[1], kv[0]))


def replay(raw: list[dict], feed: list[dict]):
    """Apply files in arrival order; return (final state, per-file summary, versions)."""
    state = {}
    versions = defaultdict(list)
    for r in raw:
        try:
            c = canon(json.loads(r["data"]))
        except Exception:
            c = None
        state[r["ce_id"]] = dict(_loaded_at=r["_loaded_at"], id_340b=r["id_340b"], data=r["data"],
                                 data_hash=r["data_hash"], canon=c)
        versions[r["ce_id"]].append((r["_loaded_at"], r["data"]))
    recs = distinct_records(feed)
    summary = []
    for name, arrived in file_order(feed):
        rows = recs[name]
        parsed = {p: parse(r["doc"]) for p, r in rows.items()}
        loadable = all(reason is None for _, _, reason in parsed.values())
        s = dict(file_name=name, arrived_at=arrived, loadable=loadable, records=len(rows),
                 new_keys=0, changed_keys=0, unchanged_keys=0, blocked_keys=0, absent_keys=0)
        if loadable:
            kept = {}
            for p in sorted(parsed):
                obj, key, _ = parsed[p]
                kept.setdefault(key, (rows[p]["doc"], obj))
            before = set(state)
            for key, (doc, obj) in kept.items():
                st = state.get(key)
                if st is None:
                    s["new_keys"] += 1
                elif st["data_hash"] is None:
                    s["blocked_keys"] += 1
                    continue
                elif st["canon"] == canon(obj):
                    s["unchanged_keys"] += 1
                    continue
                else:
                    s["changed_keys"] += 1
                state[key] = dict(_loaded_at=arrived, id_340b=obj.get("id340B"), data=doc,
                                  data_hash="new", canon=canon(obj))
                versions[key].append((arrived, doc))
            s["absent_keys"] = len(before - set(kept))
        summary.append(s)
    return state, summary, versions


def landing_feed(files: list[dict]) -> list[dict]:
    """Landing files as feed-like records: envelope elements, else JSON Lines, else one bad row."""
    out = []
    for f in files:
        text = bytes(f["content"]).decode("utf-8", "replace")
        if text.startswith("﻿"):
            text = text[1:]
        recs = None
        try:
            obj = json.loads(text)
            if isinstance(obj, dict) and isinstance(obj.get("coveredEntities"), list):
                recs = [(i, json.dumps(e)) for i, e in enumerate(obj["coveredEntities"])]
        except Exception:
            pass
        if recs is None:
            lines = [(i, ln) for i, ln in enumerate(text.replace("\r\n", "\n").split("\n")) if ln.strip()]
            try:
                if lines and all(isinstance(json.loads(ln), dict) for _, ln in lines):
                    recs = lines
            except Exception:
                pass
        if not recs:
            recs = [(-1, "not a record")]
        for pos, doc in recs:
            out.append(dict(file_name=f["path"], arrived_at=f["modification_time"], pos=pos, doc=doc))
    return out
