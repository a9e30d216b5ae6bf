"""Archives are read back exactly, and copies revisit the first page with their payload."""

import base64
import gzip
import hashlib
import os

import pytest

from canvass.llm import web_archives
from canvass.llm.web_archives import archived_pages, normalise_archives, page_records, read_records, split_records, write_archives

SCHEMA = "page_id long, url string, html string"
# Made-up pages: blank lines and record marks inside a payload, copies, empty and missing texts, a url with a line end.
PAGES = [
    (5, "http://a.example/", "<p>one</p>"), (3, "http://b.example/x?y#z", "<p>one</p>"), (9, None, "<p>one</p>"),
    (1, "http://c.example/\r\nWARC-Type: request", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\n"),
    (2, "", ""), (4, "", None), (6, "http://ü.example/", "日本語 ü\n" * 50_000), (7, "u", "\r\n"), (8, "u", "\r\n\r\n"), (10, "u", "x\r"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages, revisit_from=0):
    first = {}
    for page_id, _, html in sorted(pages):
        first.setdefault(html or "", page_id)
    out = {}
    for page_id, _, html in pages:
        size = len((html or "").encode())
        revisit = first[html or ""] != page_id and size >= revisit_from
        out[page_id] = (size, digest(html), "revisit" if revisit else "response", first[html or ""] if revisit else None)
    return out


@pytest.mark.parametrize("revisit_from", [0, 1, 100])
def test_pages_come_back(spark, tmp_path, revisit_from):
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "'x' as digest", "'y' as payload").repartition(3)
    got = archived_pages(pages, str(tmp_path / "warc"), revisit_from).collect()
    assert len(got) == len(PAGES)
    assert {r["page_id"]: tuple(r)[1:] for r in got} == expected(PAGES, revisit_from)


def test_each_record_is_a_member_of_its_own(spark, tmp_path):
    write_archives(page_records(spark.createDataFrame(PAGES, SCHEMA).coalesce(1)), str(tmp_path / "whole"))
    whole = [f for f in os.listdir(tmp_path / "whole") if f.endswith(".gz")]
    content = b"".join(gzip.decompress((tmp_path / "whole" / f).read_bytes()) for f in whole)
    index = normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path)).collect()
    members = []
    for row in sorted(index, key=lambda r: (r["path"], r["offset"])):
        with open(row["path"].removeprefix("file:"), "rb") as f:
            f.seek(row["offset"])
            members.append(gzip.decompress(f.read(row["length"])))
    assert b"".join(members) == content and len(members) == len(PAGES)
    # An archive that already has a member for each record stays the same.
    again = normalise_archives(spark, str(tmp_path / "archives"), str(tmp_path / "again"))
    assert sorted((r["offset"], r["length"]) for r in again.collect()) == sorted((r["offset"], r["length"]) for r in index)
    wanted = {html for _, _, html in PAGES if html}
    assert {bytes(r["payload"]).decode() for r in read_records(again).where("payload is not null").collect()} - {""} == wanted


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_records_across_chunks(monkeypatch, chunk):
    monkeypatch.setattr(web_archives, "CHUNK", chunk)
    record = b"WARC/1.1\r\nContent-Length: 8\r\n\r\nab\r\n\r\ncd\r\n\r\n"
    data = record * 3
    cut = (data[i : i + chunk] for i in range(0, len(data), chunk))
    assert [r for _, r in split_records(cut)] == [record] * 3
    with pytest.raises(ValueError, match="within a record"):
        list(split_records(iter([data[:-8]])))


def test_missing_and_repeated_ids_and_no_pages(spark, tmp_path):
    rows = [(None, "a", "same"), (None, "a", "same"), (4, "a", "same"), (4, "a", "same"), (5, None, "same")]
    got = archived_pages(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    assert sorted((str(r[0]), r[3], r[4]) for r in got.collect()) == [
        ("4", "response", None), ("4", "response", None), ("5", "revisit", 4), ("None", "response", None), ("None", "response", None)
    ]
    assert archived_pages(spark.createDataFrame([], SCHEMA), str(tmp_path / "b")).count() == 0
