import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crease.llm import archive, nearest, url_filter, vector_dedup
from crease.session import scratch_folder


def test_url_verdicts(spark):
    urls = {
        1: "http://shop.test/a/b?q=/x", 2: "https://www.SHOP.test/a", 3: "http://othershop.test/a/", 4: "http://shop.test", 5: None,
        6: "no scheme", 7: "ftp://x.shop.test/a/c#/z", 8: "http://shop.test/ab", 9: "://shop.test/a/",
    }
    listed = spark.createDataFrame([("shop.test", "/", "block"), ("Shop.test", "/a/", "allow"), ("shop.test", "/a/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, default="unknown").collect()}
    inner, outer = ("shop.test/a/", "allow"), ("shop.test/", "block")
    assert got == {
        1: ("shop.test", "/a/b", *inner), 2: ("www.shop.test", "/a", *outer), 3: ("othershop.test", "/a/", None, "unknown"),
        4: ("shop.test", "", None, "unknown"), 5: ("", "", None, "unknown"), 6: ("", "", None, "unknown"), 7: ("x.shop.test", "/a/c", *inner),
        8: ("shop.test", "/ab", *outer), 9: ("shop.test", "/a/", *inner),
    }
    assert url_filter.judge_urls(pages, listed.limit(0)).count() == 9


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://b.test/x", long), (2, "http://a.test/\r\ny z", long), (3, None, None), (4, "http://a.test/", ""), (5, "http://b.test/x", "short"), (6, "http://b.test/x", "short"), (9, "http://c.a.test/?q", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_folder(spark, "archives")
    archive.write_archives(pages.repartition(3), folder, "2024-01-01T00:00:00Z")
    got = archive.capture_histories(spark, folder).collect()
    want = {}
    for page, url, html in rows:
        payload = (html or "").encode()
        again = html == long and page != 9
        want[page] = (url, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 9 if again else None)
    assert {r.page_id: (r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    assert [r.url_key for r in got] == sorted(r.url_key for r in got) and len(got) == len(rows)


def test_long_payloads_and_many_ranges(spark, monkeypatch):
    """Files and ranges are bounded: small bounds give several of each and the same captures in order."""
    monkeypatch.setattr(archive, "BYTES_PER_FILE", 20_000_000)
    monkeypatch.setattr(archive, "CAPTURES_IN_A_RANGE", 20)
    rows = [(k, f"http://h{k % 7}.test/{k}", str(k) * (4_000_000 if k in (3, 5, 8) else 5)) for k in range(90)] + [(4, "http://h4.test/4", "4" * 5)]
    folder = scratch_folder(spark, "archives")
    archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder, "2024-01-01T00:00:00Z")
    files = spark.read.format("binaryFile").load(folder).count()
    got = archive.capture_histories(spark, folder)
    ordered = [(r.url_key, r.page_id) for r in got.collect()]
    assert files >= 2 and got.rdd.getNumPartitions() > 1 and ordered == sorted(ordered)
    assert sorted((r.page_id, r.payload_bytes) for r in got.collect()) == sorted((k, len(h)) for k, _, h in rows)
    empty = scratch_folder(spark, "archives")
    archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty, "2024-01-01T00:00:00Z")
    assert archive.capture_histories(spark, empty).count() == 0


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(12))) for _ in range(k)]
        assert list(archive.merged(runs)) == sorted(sum(runs, []))


def vectors(spark):
    """Made-up vectors: a tight group, exact copies, and rows that can't be compared."""
    rng = np.random.default_rng(7)
    every = [v.tolist() for v in rng.standard_normal((150, 16))]
    every += [(np.array(every[0]) + 0.05 * rng.standard_normal(16)).tolist() for _ in range(60)] + [every[1]] * 5 + [(2 * np.array(every[2])).tolist()]
    every += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    rows = [(k, v, None if k == 10 else k % 2 if k < 150 else 0, "x") for k, v in enumerate(every)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")


def comparable(rows):
    kept = [(k, np.array(v) / np.linalg.norm(v), label) for k, v, label, _ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    return [k for k, _, _ in kept], np.array([v for _, v, _ in kept]), [x for _, _, x in kept]


def test_vector_groups_match_all_pairs(spark):
    rows, table = vectors(spark)
    ids, m, labels = comparable(rows)
    linked = m @ m.T >= 0.98
    links = Counter()
    label = {r[0]: r[0] for r in rows}
    pairs = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked)) if a != b and labels[a] == labels[b] and labels[a] is not None]
    for _ in range(8):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    links.update(a for a, _ in pairs)
    got = vector_dedup.near_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {r[0]: (links[r[0]], label[r[0]], label[r[0]] == r[0]) for r in rows}
    assert len(pairs) > 500 and len(got) == len(rows)


def test_nearest_finds_nine_in_ten(spark):
    rows, table = vectors(spark)
    ids, m, _ = comparable(rows)
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = total = 0
    for q in range(len(ids)):
        if ids[q] % 5 == 0:
            score = (m * m[q]).sum(axis=1)
            score[q] = -2
            want = {ids[k] for k in np.lexsort((ids, -score))[:5]}
            hits, total = hits + len(want & set(got[ids[q]])), total + 5
    assert hits / total >= 0.9
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0
