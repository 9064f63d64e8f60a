"""Archives, URL rules and vector search against brute force, with odd and damaged input."""

import base64
import hashlib
import io
import os

import numpy as np
import pytest

from povista.llm import topk, urlrules, warc

PAGES = "page_id long, url string, html string, digest string, host string"


@pytest.fixture(scope="module")
def pages(spark):
    body = "<p>é " + "x" * 200
    rows = [(1, "http://a.com/x\ny", body), (2, None, body), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
            (7, "u", "WARC/1.1\r\n\r\n" * 40), (8, "u", "z" * 3_000_000), (None, "u", body), (2, None, body)]
    return spark.createDataFrame([(*r, "d", "h") for r in rows], PAGES).repartition(3)


def test_archives_store_equal_payloads_once(pages):
    manifest = warc.write_archives(pages, archive_bytes=2000)
    got = warc.read_archives(manifest, with_payload=True).collect()
    assert len(got) == 10 and not any(r.gap for r in got)
    for r in got:
        page = next(p for p in pages.collect() if str(p.page_id or "") == r.key)
        data = (page.html or "").encode()
        revisit = r.key == "2"
        assert (r.record_type, r.refers_to) == (("revisit", "1") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest()) and (revisit or r.payload == data)
    assert warc.write_archives(pages.where("false")).isEmpty()


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_records_after_damage(packed):
    records = []
    for i in range(6):
        data = f"page {i} WARC/1.1\nnot a record ".encode() * 50
        record = warc.build_record(str(i), "u", hashlib.sha256(data).hexdigest(), len(data), data, None, "2024-01-01T00:00:00Z")
        records.append(warc._member(record, 6) if packed else record)
    starts = np.cumsum([0, *map(len, records)])
    whole = b"".join(records)

    def read(data):
        file = io.BytesIO(data)
        file.size = lambda: len(data)
        found = list(warc.salvage(file))
        assert found[0][0] == 0 and found[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(found, found[1:]))
        return [h and h["warc-record-id"][12:-1] for _, _, h, _ in found]

    assert read(whole) == list("012345")
    # Deliberately corrupted: bytes overwritten in two records, junk in front, and the last one cut off.
    bad = bytearray(whole)
    for k in (1, 2):
        middle = (starts[k] + starts[k + 1]) // 2
        bad[middle:middle + 4] = b"\0\1\2\3"
    assert read(bytes(bad)) == ["0", None, "3", "4", "5"]
    assert read(b"junk\n" + whole[:-20]) == [None, *"01234", None]


def salvaged(data):
    file = io.BytesIO(data)
    file.size = lambda: len(data)
    return [(h and h["warc-record-id"][12:-1], gap) for _, _, h, gap in warc.salvage(file)]


def test_good_records_of_a_damaged_member_stay():
    rng = np.random.default_rng(1)
    build = lambda i, data, digest: warc.build_record(str(i), "u", digest, len(data), data, None, "2024-01-01T00:00:00Z")
    bodies = [rng.bytes(3000) for _ in range(6)]
    records = [build(i, data, hashlib.sha256(data).hexdigest()) for i, data in enumerate(bodies)]
    # Deliberately corrupted: one record of five in a member has another payload than its digest says.
    records[2] = build(2, bodies[2], "0" * 64)
    member, last = warc._member(b"".join(records[:5]), 6), warc._member(records[5], 6)
    names = [name for name, _ in salvaged(member + last)]
    assert names == ["0", "1", "3", "4", None, "5"]
    broken = bytearray(member)
    broken[len(member) * 3 // 4] ^= 255
    names = [name for name, _ in salvaged(bytes(broken) + last)]
    assert names[:2] == ["0", "1"] and names[-2:] == [None, "5"]


def test_digests_of_other_archives_and_wrong_lengths():
    data = b"x" * 500
    record = warc.build_record("1", "u", "", len(data), data, None, "2024-01-01T00:00:00Z")
    base32 = base64.b32encode(hashlib.sha1(data).digest())
    good = record.replace(b"sha256:", b"sha1:" + base32)
    bad = record.replace(b"sha256:", b"sha1:" + base32[::-1])
    assert [name for name, _ in salvaged(good + bad + good)] == ["1", None, "1"]
    # Deliberately corrupted: a length that reaches far into the records behind it.
    size = len(record.partition(b"\r\n\r\n")[2]) - 4
    long = good.replace(b"\r\nContent-Length: %d" % size, b"\r\nContent-Length: 90000000")
    assert long != good and salvaged(long + good) == [(None, "the content length is wrong"), ("1", data)]


def test_url_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("b.example.com", "/", "block"), ("example.com", "/en/", "block"), (None, "/", "block")]
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "com", "example.net", "b.example.com", "example.comx", "", "é.net", "z.b.example.com:80"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?q=/en/", "#/en/", "/EN/\n/en/")] + [None, "", "no scheme/en/", "x://a://com/en/"]
    table = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls)] + [(0, urls[0], "h", "p")], "page_id long, url string, host string, path string")
    got = urlrules.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), rest[cut:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert urlrules.judge(table.where("false"), spark.createDataFrame(rules, "host string, path string, verdict string")).isEmpty()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (300, 8)) * rng.choice([0.01, 1, 3], (300, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), "s") for i, v in enumerate(vectors)]
    rows += [(400, None, "s"), (420, [1.0, None] + [0.0] * 6, "s"), (440, [float("nan")] * 8, "s"), (460, [float("inf")] * 8, "s"), (480, [1.0, 2.0], "s"), (None, [1.0] * 8, "s")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(4)
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    for block in (4, 1000):
        got = {}
        for r in topk.nearest(table, "vec_id % 20 = 0", k=7, query_block=block).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert set(got) == set(range(0, 300, 20))
        for q, found in got.items():
            scores = whole @ whole[q]
            assert found == [(i, scores[i]) for i in sorted(set(range(300)) - {q}, key=lambda i: (-scores[i], i))[:7]]
    assert topk.nearest(table.where("false"), "true").isEmpty()


def test_scores_stay_exact_when_only_the_queries_are_large(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.integers(-2 ** 20, 2 ** 20, (1, 6)), rng.integers(-99, 99, (60, 6))])
    table = spark.createDataFrame([(i, (v + 0.0).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in topk.nearest(table, "vec_id = 0", k=60, scale=1).orderBy("rank").collect()]
    scores = vectors @ vectors[0]
    assert got == [(i, scores[i]) for i in sorted(range(1, 61), key=lambda i: (-scores[i], i))]


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    assert [n for n, _ in corpus_pipeline.STAGES] == ["language ID", "near-duplicate removal", "benchmark decontamination", "source mixing", "token output"]
    read = corpus_pipeline.known_language(spark, docs, source)
    assert read.columns == docs.columns and read.count() == docs.where(r"text RLIKE '\\p{L}'").count()


def test_all_stages_of_the_pipeline_run(spark):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    out = corpus_pipeline.run(spark, source).collect()
    assert {r.doc_id for r in out} <= {r.doc_id for r in docs.select("doc_id").collect()} and len(out) > docs.count() / 2
    end = 0
    for r in sorted(out, key=lambda r: r.start):
        assert r.start == end and r.n_tokens > 0
        end += r.n_tokens
