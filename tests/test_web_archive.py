"""Web archives written record by record come back equal, however they are cut into ranges."""

import gzip
import io
import random

from crawlframe.sources import web_archive as W

# Made-up bodies: line breaks, other alphabets, and text that looks like a record or the start of a compressed one.
BODIES = ["", "<p>one</p>\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "Zoë 漢字 \U0001f600\n\r", "\x1f\x08 x", "long " * 30_000]


def record(number, kind, body, content_type="text/html"):
    http = f"HTTP/1.1 {200 + number % 3} OK\r\nContent-Type: {content_type}\r\n\r\n".encode() + body.encode()
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Date: 2026-11-01T02:03:04.{number:06}Z\r\n"
        f"WARC-Target-URI: https://media.example.com/é?{number}\r\nContent-Length: {len(http)}\r\n\r\n"
    )
    return gzip.compress(head.encode() + http + b"\r\n\r\n")


def test_every_response_once(spark, scratch_dir):
    rng = random.Random(1)
    bodies = {i: rng.choice(BODIES) for i in range(90)}
    for part in range(3):
        own = [record(i, "warcinfo" if i % 10 == 9 else "response", bodies[i], "" if i % 4 == 0 else "text/html") for i in range(part * 30, part * 30 + 30)]
        with open(f"{scratch_dir}/{part}.warc.gz", "wb") as f:
            f.write(b"".join(own))
    read = W.read_web_archives(spark, scratch_dir, range_bytes=700)
    assert read.rdd.getNumPartitions() > 3
    got = {r["page_id"]: r for r in read.selectExpr("*", "unix_micros(fetched_at) as at").collect()}
    assert read.count() == len(got) == 81
    for i, r in got.items():
        assert (r["html"], r["http_status"], r["url"]) == (bodies[i], 200 + i % 3, f"https://media.example.com/é?{i}")
        assert r["content_type"] == (None if i % 4 == 0 else "text/html")
        assert r["at"] == 1793498584000000 + i


def test_damaged_and_cut_records_are_left_out():
    whole = [record(i, "response", f"body {i} " * 50) for i in range(5)]
    broken = bytearray(whole[2])
    broken[30:60] = bytes(30)
    data = whole[0] + whole[1] + bytes(broken) + whole[3] + whole[4][:-40]
    found = [row[0] for part in W.members(io.BytesIO(data), 0, len(data)) for row in W.responses(part)]
    assert found == [0, 1, 3]
