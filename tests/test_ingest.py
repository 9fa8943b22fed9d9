"""Record cleaning checked against a plain-Python version of the same rules."""

import datetime as dt
import json
import os
import re

import pytest

from kinoflow.plans import ingest_jobs as jobs

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def _int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == v and abs(v) < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def _truthy_non_string(v):
    return not isinstance(v, str) and bool(v)


def reason(rec):
    if not isinstance(rec, dict):
        return "not_object"
    mid = rec.get("mal_id")
    if mid is None or mid is False or (not isinstance(mid, bool) and isinstance(mid, (int, float)) and mid == 0) or _int(mid) is None:
        return "missing_id"
    t = rec.get("title")
    if not isinstance(t, str) or not t.strip(WS):
        return "missing_title"
    if "status" in rec and not isinstance(rec["status"], str):
        return "bad_status"
    if "images" in rec:
        im = rec["images"]
        if not isinstance(im, dict) or ("jpg" in im and not isinstance(im["jpg"], dict)):
            return "bad_images"
    if any(_truthy_non_string(rec.get(f)) for f in ("title_english", "synopsis", "duration", "rating")):
        return "bad_field"
    if rec.get("aired") is not None and not isinstance(rec["aired"], dict):
        return "bad_field"
    return None


def season(month):
    return "spring" if 3 <= month <= 5 else "summer" if 6 <= month <= 8 else "fall" if 9 <= month <= 11 else "winter"


def clean(rec):
    aired = rec.get("aired") if isinstance(rec.get("aired"), dict) else {}
    frm = aired.get("from")
    ok = isinstance(frm, str) and ISO.match(frm)
    year = int(frm[:4]) if ok else None
    if year is None:
        y = _int(rec.get("year"))
        year = y if y else None
    syn = rec.get("synopsis")
    syn = syn.strip(WS) if isinstance(syn, str) and syn else None
    if syn is not None and syn.lower() in ("none", "n/a", "null"):
        syn = None
    jpg = (rec.get("images") or {}).get("jpg") or {}
    large, normal = jpg.get("large_image_url"), jpg.get("image_url")
    image = large if isinstance(large, str) and large else normal if isinstance(normal, str) and normal else None
    status = rec.get("status")
    status = status.strip(WS) if isinstance(status, str) else ""
    genres = [g["name"] for g in rec.get("genres") or [] if isinstance(g, dict) and isinstance(g.get("name"), str) and g["name"]] if isinstance(rec.get("genres"), list) else []
    return (
        _int(rec["mal_id"]), rec["title"].strip(WS), status or "Unknown", year,
        season(int(frm[5:7])) if ok else None, tuple(genres), image, syn,
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_cleaning_matches_plain_python(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    scanned = jobs.scan_pages(spark, base).collect()
    want_rejects, want_clean = {}, {}
    for r in scanned:
        key = (r.run_id, r.feed, r.page, r.pos)
        rec = json.loads(r.record)
        why = reason(rec)
        if why:
            want_rejects[key] = why
        else:
            want_clean[key] = clean(rec)
    got_rejects = {(r.run_id, r.feed, r.page, r.pos): r.reason for r in jobs.reject_malformed(spark, base).collect()}
    assert got_rejects == want_rejects
    got = {
        (r.run_id, r.feed, r.page, r.pos): (
            r.item_id, r.title, r.status, r.year, r.season, tuple(r.genres), r.image_url, r.synopsis
        )
        for r in jobs.normalize_records(spark, base).collect()
    }
    assert got.keys() == want_clean.keys()
    diffs = [(k, got[k], want_clean[k]) for k in got if got[k] != want_clean[k]]
    assert not diffs, diffs[:3]


def test_scan_stops_and_skips(spark, tmp_path):
    pages = [
        ("r", "f", 1, dt.datetime(2026, 1, 1, 0, 0, 1), 200, json.dumps({"pagination": {"has_next_page": True}, "data": [{"a": 1}, 2]})),
        ("r", "f", 2, dt.datetime(2026, 1, 1, 0, 0, 2), 500, None),
        ("r", "f", 3, dt.datetime(2026, 1, 1, 0, 0, 3), 200, json.dumps({"pagination": {"has_next_page": True}, "data": [{"b": 1}]})),
        ("r", "f", 3, dt.datetime(2026, 1, 1, 0, 0, 4), 200, json.dumps({"pagination": {"has_next_page": False}, "data": [{"c": 1}]})),
        ("r", "f", 4, dt.datetime(2026, 1, 1, 0, 0, 5), 200, json.dumps({"pagination": {"has_next_page": True}, "data": [{"d": 1}]})),
        ("r", "g", 1, dt.datetime(2026, 1, 1, 0, 0, 1), 200, json.dumps({"pagination": {"has_next_page": True}, "data": [{"e": 1}]})),
        ("r", "g", 2, dt.datetime(2026, 1, 1, 0, 0, 2), 200, json.dumps({"pagination": {"has_next_page": True}, "data": []})),
        ("r", "g", 3, dt.datetime(2026, 1, 1, 0, 0, 3), 200, json.dumps({"pagination": None, "data": [{"f": 1}]})),
    ]
    df = spark.createDataFrame(pages, "run_id string, feed string, page int, fetched_at timestamp, http_status int, body string")
    df.write.parquet(str(tmp_path / "feed_pages.parquet"))
    got = sorted((r.feed, r.page, r.pos, r.record) for r in jobs.scan_pages(spark, str(tmp_path)).collect())
    assert got == [
        ("f", 1, 0, '{"a":1}'), ("f", 1, 1, "2"), ("f", 3, 0, '{"c":1}'), ("g", 1, 0, '{"e":1}'),
    ]
