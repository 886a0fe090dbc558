"""Archives read back, and top-k search against scoring every pair, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import functions as F

from surveyspark.llm import topk, warc
from surveyspark.llm.storage import open_file
from surveyspark.session import work_dir


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 300)
    html = [None, "", "<p>é</p>", "x" * 5000, "same", "same", "same", "\r\n\r\nContent-Length: 3", "<p>é</p>"]
    ids = [1, 2, 3, 4, 5, 9, 9, None, 8]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.example/ {i}", h) for i, h in zip(ids, html)],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, work_dir(spark, "warc"))
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to,
                   None if r.payload is None else bytes(r.payload))
                  for r in warc.read_records(index).collect())
    holder = {"": 2, "<p>é</p>": 8, "same": 9}
    want = Counter()
    for i, h in zip(ids, html):
        data, to = (h or "").encode(), holder.get(h or "")
        to = None if to == i else to
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i, len(data), digest, to, data if to is None else None] += 1
    assert got == want
    for (path,) in index.select("path").distinct().collect():
        frames = warc.seek_table(path)
        with open_file(path) as f:
            plain = zstandard.ZstdDecompressor().stream_reader(f.read(), read_across_frames=True).read(1 << 20)
        assert len(plain) == sum(size for _, size in frames) and plain.startswith(b"WARC/1.1\r\n")


def test_archives_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", 2000)
    pages = spark.createDataFrame([(i, None, f"<p>{i}</p>" * 200) for i in range(300)], "page_id long, url string, html string")
    read = warc.read_records(warc.write_archives(pages.coalesce(1), work_dir(spark, "test_archives")))
    tasks = read.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 300
    assert warc.read_records(warc.write_archives(pages.limit(0), work_dir(spark, "test_archives"))).count() == 0


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 12).tolist()) for i in range(400)]
    rows += [(i, rows[i][1]) for i in (0, 50, 60)] + [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12),
                                                      (None, [1.0] * 12), (1050, [0.5, 0.5]), (1100, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    monkeypatch.setattr(topk, "BLOCK", 100)
    index = topk.build_index(vectors, work_dir(spark, "index"))
    got = sorted(map(tuple, topk.search(index, topk.indexed_vectors(index).filter("vec_id % 50 = 0")).collect()))
    usable = [(i, np.floor(256 * np.array(v))) for i, v in rows[:403]]
    want = []
    for k, (i, v) in enumerate(usable):
        if i % 50 == 0:
            hits = sorted((-int(v @ u), j) for m, (j, u) in enumerate(usable) if m != k)[:5]
            want += [(i, n, j, -s) for n, (s, j) in enumerate(hits, 1)]
    assert got == sorted(want)
    none = topk.build_index(vectors.limit(0), work_dir(spark, "index"))
    assert topk.search(none, topk.indexed_vectors(none)).collect() == []
