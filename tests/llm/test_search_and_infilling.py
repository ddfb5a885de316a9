"""Fingerprint groups, fill-in-the-middle and hard negatives against plain versions. All rows are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from skein.llm import hard_negatives, infilling, jobs, simhash
from skein.llm.components import attach, connected_components

DOCS = "doc_id long, text string, n long, print string, label string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use as well."""
    return spark.createDataFrame([(i, text, 7, "x", None) for i, text in enumerate(texts)], DOCS)


def words(seed, count):
    return random.Random(seed).choices("river stone house light under window bright Walking Été ß 日本".split(), k=count)


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest row number reachable over fingerprints at most two bits apart."""
    prints = np.array(prints, np.uint64)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 2) for p in prints]
    label = np.arange(len(prints))
    while (new := np.array([label[n].min() for n in near])).tolist() != label.tolist():
        label = new
    return label.tolist()


def test_near_copies_equal_a_plain_version(spark):
    base = [words(i, 400) for i in range(12)]
    changed = [[*b[:k], "changed", *b[k + 1:]] for b in base for k in (5, 100, 399)]
    texts = [" ".join(w) for w in base + changed] + ["\t".join(base[0]), None, "", "  \n", "one", "One two", "one  two", " ", " ".join(base[3]).upper()]
    got = simhash.near_copies(docs(spark, texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_groups(prints)
    assert len({r.component_id for r in got}) < len(texts) - 5


def test_long_texts_are_hashed_slice_by_slice(monkeypatch):
    texts = [" ".join(words(1, 500)).encode(), b"x" * 900, b" " * 900 + b"a b", b""]
    whole = [simhash.fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "SLICE", 37)
    assert [simhash.fingerprint(t) for t in texts] == whole


@pytest.mark.parametrize("crowd", [2, 64])
def test_fingerprint_links_connect_what_is_two_bits_apart(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1, 3, 7, 15, 1 << 63}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(20):
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                at ^= 1 << bit
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    labels = connected_components(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))).collect()
    groups = {r.node: r.label for r in labels}
    got = [groups.get(p, p) for p in signed]
    first = {}
    for p, label in zip(got, plain_groups(prints), strict=True):
        assert first.setdefault(label, p) == p
    assert len(set(got)) == len(first)


def test_attach_keeps_all_rows(spark):
    rows = spark.createDataFrame([(1,)] * 50 + [(2,), (3,), (None,)], "k int")
    facts = spark.createDataFrame([(1, "often", 50_000), (2, "seldom", 1)], "k int, v string, n long")
    got = attach(rows, facts, "k", "n").groupBy("k", "v").count().collect()
    assert sorted((r.k or 0, r.v or "", r["count"]) for r in got) == [(0, "", 1), (1, "often", 50), (2, "seldom", 1), (3, "", 1)]


TEXTS = ["", None, "a", "<P> stays", "ab <S", "é" * 41, "日本語のテキスト" * 9, "plain words " * 30, "M><S", "😀😃" * 20, " ".join(words(2, 300))] + [f"text {i} " * i for i in range(40)]


@pytest.mark.parametrize("frame_bytes", [7, 100, 1 << 17])
def test_infilling_equals_a_plain_version(spark, monkeypatch, frame_bytes):
    monkeypatch.setattr(infilling.to_frames, "__defaults__", ("text", frame_bytes))
    rows = docs(spark, TEXTS)
    output = infilling.fill_in_middle(rows.unionByName(rows.where("doc_id = 9")))
    got = {r.key: r for r in infilling.digests(output).collect()}
    texts = {r.key: r.output for r in infilling.to_text(output).collect()}
    assert infilling.digests(output).count() == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        text = text or ""
        n, digest = len(text), hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[8 * j:8 * j + 8], 16) for j in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
        if not text or any(m in text for m in parts) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        else:
            form, order = ("spm", ("<S>", "<P>", "<M>")) if h[3] % 100 < 20 else ("psm", ("<P>", "<S>", "<M>"))
            expected = (form, a, b - a, "".join(m + parts[m] for m in order))
        assert (got[i].form, got[i].prefix_chars, got[i].middle_chars, texts[i]) == expected
        assert got[i].n == n and got[i].output_sha256 == hashlib.sha256(expected[3].encode()).hexdigest()
        assert got[i].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_only_frames_with_a_cut_are_compressed_anew(spark):
    text = " ".join(words(3, 3000))
    stored, _ = jobs.materialize(infilling.to_frames(docs(spark, [text]).select("doc_id", "text"), frame_bytes=1000), "frames")
    cut = stored.withColumns({"form": F.lit("psm"), "prefix_chars": F.lit(4000), "middle_chars": F.lit(5000)})
    before = {bytes(r.data) for r in stored.collect()}
    after = [bytes(r.data) for r in infilling.rearrange(cut).collect()]
    assert sum(not any(data.endswith(old) for old in before) for data in after) <= 5


def plain_negatives(ids, labels, vectors):
    whole, found = np.floor(256 * vectors).astype(np.int64), []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = np.lexsort([ids, -score])
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            found += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("step, cluster", [(2048, 64), (16, 4)])
def test_hard_negatives_equal_a_plain_version(spark, monkeypatch, step, cluster):
    monkeypatch.setattr(hard_negatives, "CLUSTER", cluster)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 12)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.6
    vectors[50:120] = vectors[50]  # many copies of one vector
    vectors[130] = 0
    ids, labels = np.arange(400), rng.integers(0, 3, 400)
    labels[399] = 9  # alone with its label
    rows = [(int(i), v.tolist(), int(label), 1) for i, v, label in zip(ids, vectors, labels, strict=True)]
    odd = [(400, None, 1, 1), (410, [1.0, None] * 4, 1, 1), (420, [float("nan")] * 8, 1, 1), (430, [1.0] * 8, None, 1), (440, [1.0, 2.0], 1, 1), (450, [], 1, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(ids, labels, vectors)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_walk_ends_before_the_end_of_its_list(spark, monkeypatch):
    """Anchors that point one way need only the top of the list, in the order of its bounds."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 4))
    anchors = hard_negatives.cluster_anchors(np.array([-1]), np.array([0]), np.array([[256.0, 0, 0, 0]]))
    looked_at, score = [], hard_negatives._scores
    monkeypatch.setattr(hard_negatives, "STEP", 50)
    monkeypatch.setattr(hard_negatives, "_scores", lambda a, b: looked_at.append(len(b)) or score(a, b))
    whole = np.floor(256 * vectors)
    batch = hard_negatives.pa.RecordBatch.from_pandas(pd.DataFrame({"id": np.arange(3000), "label": np.zeros(3000, int), "v": list(whole)}))
    walk = hard_negatives._walk(anchors, np.array([[hard_negatives.NONE]]), np.array([[hard_negatives.LAST]]), 5, True)
    found = next(walk(iter([batch]))).to_pandas()
    assert sorted(found["score"]) == sorted((256 * whole[:, 0]).astype(int))[-5:]
    assert sum(looked_at) < 300
