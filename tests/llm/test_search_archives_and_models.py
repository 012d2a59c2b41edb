"""Vector search against brute force, archive round trips, fingerprints and language-model sums."""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np

from strata.llm import nearest
from strata.llm.fingerprint import fingerprint, likeness, telling_terms
from strata.llm.nearest import ProjectionIndex, nearest_vectors
from strata.llm.warc import read_records, write_archives
from strata.session import new_run_dir


def test_search_finds_nine_in_ten_neighbours_and_skips_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 32))
    vectors = (centres[rng.integers(0, 30, 2000)] + 0.6 * rng.standard_normal((2000, 32))).tolist()
    for i in range(300, 320):
        vectors[i] = vectors[300]
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [1.0, None] * 16), (3004, [float("inf")] * 32), (3005, []), (3006, [1.0]), (None, vectors[0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, rows in found.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(2000), -scores.round(12)))[:5]
        hits += len({i for i, _ in rows} & set(best.tolist()))
        assert all(abs(scores[i] - s) < 1e-12 for i, s in rows)
    assert len(found) == 40 and hits >= 0.9 * 5 * 40
    assert [i for i, _ in found[300]] == [301, 302, 303, 304, 305]
    three = frame.where("vec_id < 3")
    assert nearest_vectors(three, three.where("vec_id = 0")).count() == 2
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_equal_vectors_score_alike_in_every_block():
    rng = np.random.default_rng(5)
    same, query = rng.standard_normal(67), rng.standard_normal(67)
    scores = set()
    for rows in range(1, 40):
        vectors = np.vstack([rng.standard_normal((rows, 67)), same])
        found, values = ProjectionIndex(vectors).search(query, np.arange(rows + 1), -1, rows + 1)
        scores.add(values[found == rows][0])
    assert len(scores) == 1


def test_a_block_of_vectors_is_sent_as_rows_and_not_whole_beside_every_group_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(6)
    frame = spark.createDataFrame([*enumerate(rng.standard_normal((600, 8)).tolist())], "vec_id long, embedding array<double>")
    wanted = sorted(nearest_vectors(frame, frame.where("vec_id % 10 = 0")).collect())
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 200)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 25)
    found = nearest_vectors(frame, frame.where("vec_id % 10 = 0"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan
    assert sorted(found.collect()) == wanted and len(wanted) == 300


def test_pages_come_back_from_archives(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (5, None, None), (4, "u v\r\nw", ""), (6, "x", "\r\n\r\n" * 3), (7, "x", "long " * 200_000), (7, "x", "long " * 200_000), (None, "x", "alone")]
    folder = new_run_dir(spark, "warc-test")
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_records(index, folder).collect()))
    wanted = []
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        revisit = first is not None and page != first
        wanted.append((page or 0, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    assert got == sorted(wanted)
    assert [r.page_id for r in read_records(index.where("page_id = 6"), folder).collect()] == [6]


def test_fingerprints_of_equal_edited_and_other_texts(spark, documents):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"t{x}" for x in rng.integers(0, 400, 120)) for _ in range(200)]
    docs = documents([*enumerate(texts), (900, texts[0]), (901, None), (902, ""), (903, "unknownword")])
    lexicon = spark.sparkContext.broadcast(telling_terms(docs, log2_cells=16))
    prints = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint("text", lexicon).alias("f")).collect()}
    assert prints[900] == prints[0] != prints[1] and prints[901] == prints[902]
    edited = [(i, t, " ".join(t.split()[:100] + texts[i - 1].split()[:20]), texts[i - 1]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(edited, "i int, text string, edited string, other string")
    near = frame.select(*(likeness(fingerprint("text", lexicon), fingerprint(c, lexicon)).alias(c) for c in ("text", "edited", "other"))).collect()
    assert all(r.text == 1 for r in near)
    assert np.mean([r.edited for r in near]) > 0.3 + np.mean([r.other for r in near])
