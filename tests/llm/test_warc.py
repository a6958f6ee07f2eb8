"""Archives: an exact round trip, and salvage of deliberately damaged files."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from memberflow.llm.queries import archived_pages
from memberflow.llm.tables import new_path
from memberflow.llm.warc import read_archives, salvaged, write_archives


def test_round_trip(spark):
    rnd = random.Random(4)
    htmls = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "z" * 3_000_000]
    htmls += [rnd.choice(["page %d" % rnd.randint(0, 9)]) * 30 for _ in range(60)]
    rows = [(i, rnd.choice([None, "http://a.net/x y\n", "http://é.net/"]), h, 1) for i, h in enumerate(htmls)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    got = read_archives(write_archives(df, new_path(spark, "warc"))).collect()
    assert len(got) == len(rows) and not any(r.problem for r in got)
    first = {}
    for i, h in enumerate(htmls):
        first.setdefault(h or "", i)
    for r in got:
        i = int(r.record_id.removeprefix("urn:page:"))
        body = (htmls[i] or "").encode()
        copy = len(body) >= 100 and first[htmls[i]] != i
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first[htmls[i]]}") if copy else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert bytes(r.payload) == (b"" if copy else body)
    long = spark.createDataFrame([(1, "http://a.net/?q=" + "x:y\r\n" * 200_000, "a"), (2, "data:" + "é" * 500_000, "b"), (3, None, "c")],
                                 "page_id long, url string, html string")
    assert {(r.record_id, bytes(r.payload)) for r in read_archives(write_archives(long, new_path(spark, "warc"))).collect()} == {
        ("urn:page:1", b"a"), ("urn:page:2", b"b"), ("urn:page:3", b"c")}
    assert read_archives(write_archives(df.limit(0), new_path(spark, "warc"))).count() == 0


def test_query_returns_every_page(spark, scratch_dir):
    rnd = random.Random(9)
    pages = [(i, rnd.choice([None, "http://a.net/" + "p" * 300_000, "x"]), rnd.choice([None, "", "é" * 49, "é" * 50, "b" * 200]))
             for i in range(40)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch_dir}/pages.parquet")
    first, want = {}, set()
    for i, _, html in pages:
        body = (html or "").encode()
        kept = first.setdefault(body, i)
        copy = len(body) >= 100 and kept != i
        want.add((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if copy else "response", kept if copy else None))
    assert set(map(tuple, archived_pages(spark, scratch_dir).collect())) == want


def records():
    """Small valid records, made up for the test."""
    out = []
    for i in range(40):
        body = f"payload {i} ".encode() * (i * i + 1)
        out.append(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:r:{i}>\r\nWARC-Payload-Digest: sha256:"
                   f"{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    return out


@pytest.mark.parametrize("zipped", [True, False])
@pytest.mark.parametrize("seed", range(8))
def test_salvage_loses_only_damaged_records(zipped, seed):
    rnd = random.Random(seed)
    parts = [gzip.compress(r) if zipped else r for r in records()]
    begins = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    data = bytearray(b"".join(parts))
    hit = set()
    for _ in range(rnd.randint(1, 4)):          # bytes overwritten on purpose
        i = rnd.randrange(len(parts))
        # Not in a plain record's header, which no checksum covers.
        at = rnd.randrange(begins[i] + (10 if zipped else parts[i].find(b"\r\n\r\n") + 4), begins[i + 1] - 4)
        data[at] ^= 0x55
        hit.add(i)
    if seed % 2:                                # the last record is cut off on purpose
        del data[-9:]
        hit.add(len(parts) - 1)
    found = list(salvaged(pa.BufferReader(bytes(data))))
    assert {r["record_id"] for r in found if "problem" not in r} >= {f"urn:r:{i}" for i in range(40) if i not in hit}
    at = 0
    for entry in found:                         # records and gaps cover the file
        assert entry["offset"] == at
        at += entry["length"]
    assert at == len(data) and any("problem" in r for r in found)


@pytest.mark.parametrize("damage", ["record", "first version line", "cut", "checksum", "stream"])
def test_salvage_within_a_member_of_many_records(damage):
    parts, lost = records(), set()
    if damage == "record":                      # all damage here is made on purpose
        parts[20], lost = parts[20].replace(b"payload 20", b"payload XX", 1), {20}
    elif damage == "first version line":
        parts[0], lost = b"X" + parts[0][1:], {0}
    data = bytearray(gzip.compress(b"".join(parts), 0 if damage == "stream" else 6))
    if damage == "cut":
        del data[-9 - len(data) // 10:]
        lost = set(range(20, 40))
    elif damage == "checksum":
        data[-6] ^= 0x55
    elif damage == "stream":                    # stored bytes: only one payload changes, and the checksum fails
        data[data.index(b"payload 30 ") + 3] ^= 0x55
        lost = {30}
    after = b"".join(map(gzip.compress, records()[:2]))
    found = list(salvaged(pa.BufferReader(bytes(data) + (b"" if damage == "cut" else after))))
    got = [r["record_id"] for r in found if "problem" not in r]
    assert any("problem" in r for r in found) and len(got) == len(set(got)) + (0 if damage == "cut" else 2 - (0 in lost))
    assert set(got) >= {f"urn:r:{i}" for i in range(40) if i not in lost}
