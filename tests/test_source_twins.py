"""Jobs without a SQL statement against plain-Python versions over the whole tables."""

import base64
import binascii
import csv
import datetime as dt
import io
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from florin import presets as P
from florin.jobs import  dashboards, feeds, mail


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _decode(content):
    try:
        return bytes(content).decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return bytes(content).decode("latin-1"), "latin-1"


def _lines(text):
    return [line for line in re.split(r"\r?\n", text) if line != ""]


def _snapshot_day(name):
    if len(name) < 10:
        return None
    code = name[-10:-4]
    if not re.fullmatch(r"[0-9]{6}", code):
        return None
    yy = int(code[4:])
    try:
        return dt.date((1900 if yy >= 69 else 2000) + yy, int(code[2:4]), int(code[:2]))
    except ValueError:
        return None


def _latest(files):
    best = {}
    pattern = re.compile(r"(" + "|".join(P.CODE_LIST_PREFIXES) + r").{6}\.txt")
    for f in files:
        if not pattern.fullmatch(f["name"]):
            continue
        day = _snapshot_day(f["name"])
        key = (day is not None, day or dt.date.min, f["modification_time"], f["path"])
        prefix = f["name"][:2]
        if prefix not in best or key > best[prefix][0]:
            best[prefix] = (key, f)
    return {p: f for p, (_, f) in best.items()}


@pytest.fixture(scope="module")
def landed(sf01):
    return _table(sf01, "landed_files")


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _color_rows(landed):
    latest = _latest(landed)

    def fields(prefix):
        if prefix not in latest:
            return []
        return [line.split(";") for line in _lines(_decode(latest[prefix]["content"])[0])]

    def get(fs, i):
        return fs[i] if i < len(fs) else ""

    types = {get(fs, 0) for fs in fields("CE") if "kleur" in get(fs, 1).lower()}
    return {(20, get(fs, 1), get(fs, 2), "", "", "", "", "", "", "", get(fs, 3), get(fs, 4), get(fs, 5))
            for fs in fields("CV") if get(fs, 0) in types}


def _escape(v):
    if v is None:
        return ""
    return re.sub(r'([\\;"\r\n])', r"\\\1", str(v))


def _flatten(obj, prefix=""):
    for k, v in obj.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict):
            yield from _flatten(v, name + ".")
        elif v is None:
            yield name, None
        elif isinstance(v, str):
            yield name, v
        else:
            yield name, json.dumps(v, separators=(",", ":"))


def test_approx_distinct_within_bounds(spark, sf01):
    rows = _table(sf01, "gln_mutations")
    exact, counts = {}, {}
    for r in rows:
        req = r["GLN_code_requester"]
        if req is None or req == "":
            continue
        counts[req] = counts.get(req, 0) + 1
        exact.setdefault(req, set())
        if r["GLN_company_address_code"] is not None:
            exact[req].add(r["GLN_company_address_code"])
    got = {r.GLN_code_requester: (r.rows, r.glns)
           for r in feeds.approx_distinct_gln_per_requester(spark, sf01).collect()}
    assert set(got) == set(counts)
    for req, (n, est) in got.items():
        true = len(exact[req])
        assert n == counts[req]
        assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approx_quartiles_rank_error(spark, sf01):
    exact = {r.naam_dienst: r for r in dashboards.service_price_quartiles(spark, sf01).collect()}
    prices = {}
    for r in _table(sf01, "subscriptions"):
        if r["naam_dienst"] is not None and r["netto_prijs"] is not None:
            prices.setdefault(r["naam_dienst"], []).append(r["netto_prijs"])
    got = dashboards.approx_service_price_quartiles(spark, sf01).collect()
    assert {r.naam_dienst for r in got} == set(exact)
    for r in got:
        xs = sorted(prices[r.naam_dienst])
        n = len(xs)
        assert (r.n_prices, r.min_price, r.max_price) == (n, xs[0], xs[-1])
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [j for j, x in enumerate(xs) if x == v]
            assert ranks and min(abs(j - p * (n - 1)) for j in ranks) <= 0.01 * n + 1


def _bulb_files(root):
    files = []
    seen = set()
    for m in _table(root, "messages"):
        if m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        sender = ((m["sender"] or {}).get("email_address") or {}).get("address")
        if not (m["folder"] == P.BULB_FOLDER and sender and sender.lower() in P.BULB_SENDERS
                and m["has_attachments"]):
            continue
        for pos, a in enumerate(m["attachments"] or []):
            name = a["name"] or ""
            if "." not in name or name.rsplit(".", 1)[1].lower() != "csv" or a["content_bytes"] is None:
                continue
            try:
                text = base64.b64decode(a["content_bytes"]).decode("utf-8")
            except (binascii.Error, ValueError, UnicodeDecodeError):
                continue
            records = [r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r]
            if records:
                files.append((m["message_id"], pos, records[0], records[1:]))
    return files


def test_merge_bulb_mutations(spark, sf001):
    kept = []
    for mid, pos, header, data in _bulb_files(sf001):
        rows = [(i, {h: (v if v != "" else None) for h, v in zip(header, rec)}) for i, rec in enumerate(data)]
        rows = [(i, r) for i, r in rows if any(v is not None for v in r.values())]
        cols = {h for _, r in rows for h, v in r.items() if v is not None}
        for i, r in rows:
            wide = {c: (r.get(c) if c in cols else "") for c in P.BULB_COLUMNS}
            if wide["Bedrijfsnaam"] and wide["Bedrijfsnaam"].strip():
                kept.append((mid, pos, i, wide))
    no_pc = all((w["Postcode"] or "") == "" for *_, w in kept)
    no_st = all((w["Straat"] or "") == "" for *_, w in kept)
    expected = set()
    for mid, pos, i, w in kept:
        kvk = w["KvK"] or ""
        expected.add((mid, pos, i, w["GLN"], w["Bedrijfsnaam"], "2", "O",
                      "0" + kvk if 1 < len(kvk) < 8 else kvk,
                      "0" if no_st else w["Straat"], "0" if no_pc else w["Postcode"]))
    got = {tuple(r) for r in mail.merge_bulb_mutations(spark, sf001).collect()}
    assert got == expected
