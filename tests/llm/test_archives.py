"""Reading archives whose payloads are full of text that looks like records, made up for the test."""

from __future__ import annotations

import hashlib

import pyarrow as pa

from starflow.llm import warc


def test_false_record_starts_are_not_hashed(monkeypatch):
    false = f"{warc.MAGIC}WARC-Type: response\r\nContent-Length: 90000{warc.GAP}" + "x" * 100
    payload = false * 800
    block = f"HTTP/1.1 200 OK{warc.GAP}{payload}"
    entry = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: {len(block)}{warc.GAP}{block}{warc.GAP}"
    parts = (entry % 1 + entry % 2).split(warc.MAGIC)
    hashed = []

    class Counting:
        def __init__(self):
            self.real = hashlib.new("sha256")

        def update(self, data):
            hashed.append(len(data))
            self.real.update(data)

        def hexdigest(self):
            return self.real.hexdigest()

    monkeypatch.setattr(warc.hashlib, "sha256", Counting)
    batch = pa.record_batch({"file": ["f"] * len(parts), "value": pa.array([p.encode() for p in parts], pa.binary())})
    links = pa.Table.from_batches(warc._links(iter([batch.slice(0, 900), batch.slice(900)])))
    assert links.num_rows == 1602 and sum(hashed) == 2 * len(payload)
    found = warc._reachable(links).to_pylist()
    digest = hashlib.new("sha256", payload.encode()).hexdigest()
    assert [list(r.values())[4] for r in found] == [1, 2]
    assert [list(r.values())[-2:] for r in found] == [[len(payload), digest]] * 2
