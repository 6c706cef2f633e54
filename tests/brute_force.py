"""Plain-Python versions of the harvest and load rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from html.parser import HTMLParser
from pathlib import Path

import duckdb

DEFAULT = "No description available"
FAILED = "Failed to retrieve description"


def read(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{Path(tables_dir) / (name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        rec = dict(zip(cols, row))
        for k, v in rec.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                rec[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(rec)
    return out


def pick_latest(rows: list[dict], key) -> dict:
    """Latest fetched_at, then lowest status, then smallest body (a missing body last)."""
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    chosen = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (-r["fetched_at"].timestamp(), r["status"], r["body"] is None, r["body"] or ""))
        chosen[k] = rs[0]
    return chosen


def load_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def fits(obj) -> bool:
    """The body's eleven fields have the raw record types (or are null/absent)."""
    if not isinstance(obj, dict):
        return False
    for f in ("id", "metacritic", "playtime"):
        if obj.get(f) is not None and not is_int(obj[f]):
            return False
    if obj.get("rating") is not None and (not isinstance(obj["rating"], (int, float)) or isinstance(obj["rating"], bool)):
        return False
    for f in ("slug", "name", "released", "background_image", "description"):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return False
    for f in ("parent_platforms", "genres"):
        v = obj.get(f)
        if v is not None and (not isinstance(v, list) or not all(isinstance(e, dict) for e in v)):
            return False
    return True


def platforms_of(v):
    if v is None:
        return None
    return tuple((None,) if e.get("platform") is None else ((e["platform"].get("name"),),) for e in v)


def genres_of(v):
    if v is None:
        return None
    return tuple((e.get("name"),) for e in v)


def harvest(tables_dir: str):
    """(records, elements, lookups, stops) following the harvest rules."""
    runs = read(tables_dir, "harvest_runs")
    pages = pick_latest(read(tables_dir, "listing_pages"), lambda r: (r["harvest_id"], r["page"]))
    details = pick_latest(read(tables_dir, "detail_responses"), lambda r: (r["harvest_id"], r["key"]))

    def good(resp):
        if resp is None or resp["status"] != 200:
            return None
        obj = load_json(resp["body"])
        if not isinstance(obj, dict):
            return None
        res = obj.get("results")
        return res if isinstance(res, list) and res else None

    elements, stops, kept_pages = [], {}, defaultdict(list)
    for run in runs:
        h = run["harvest_id"]
        stops[h] = None
        for p in range(run["start_page"], run["max_page"] + 1):
            res = good(pages.get((h, p)))
            if res is None:
                stops[h] = p
                break
            kept_pages[h].append(p)
            for pos, e in enumerate(res, start=1):
                eid = e.get("id") if isinstance(e, dict) else None
                elements.append({"harvest_id": h, "page": p, "pos": pos, "element": e, "id": eid if is_int(eid) else None})
    records = []
    seq = defaultdict(int)
    for el in elements:
        if el["id"] is None:
            continue
        resp = details.get((el["harvest_id"], el["id"]))
        if resp is None or resp["status"] != 200:
            continue
        obj = load_json(resp["body"])
        if not fits(obj):
            continue
        seq[el["harvest_id"]] += 1
        records.append(
            {
                "harvest_id": el["harvest_id"],
                "seq": seq[el["harvest_id"]],
                "id": obj.get("id"),
                "slug": obj.get("slug"),
                "name": obj.get("name"),
                "released": obj.get("released"),
                "background_image": obj.get("background_image"),
                "rating": None if obj.get("rating") is None else float(obj["rating"]),
                "metacritic": obj.get("metacritic"),
                "playtime": obj.get("playtime"),
                "parent_platforms": platforms_of(obj.get("parent_platforms")),
                "genres": genres_of(obj.get("genres")),
                "description": obj["description"] if "description" in obj else DEFAULT,
                "_has_description": "description" in obj,
            }
        )
    return {
        "runs": runs,
        "pages": pages,
        "details": details,
        "elements": elements,
        "records": records,
        "stops": stops,
        "kept_pages": kept_pages,
    }


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        self.skip += tag in ("script", "style", "template")

    def handle_endtag(self, tag):
        if tag in ("script", "style", "template") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.out.append(data)


def clean(text):
    if not text:
        return text
    p = _Text()
    p.feed(text)
    p.close()
    plain = "".join(p.out).replace("�", "")
    return re.sub(r"\s+", " ", plain).strip()


def flatten(r: dict) -> tuple:
    released = r["released"]
    plats = r["parent_platforms"] or ()
    gens = r["genres"] or ()
    plat_names = [e[0][0] for e in plats if e[0] is not None and e[0][0] is not None]
    genre_names = [e[0] for e in gens if e[0] is not None]
    return (
        r["id"],
        r["slug"],
        r["name"],
        released,
        released.split("-")[0] if released else None,
        r["background_image"],
        r["rating"],
        r["metacritic"],
        r["playtime"],
        ", ".join(plat_names),
        ", ".join(genre_names),
        clean(r["description"]),
    )
