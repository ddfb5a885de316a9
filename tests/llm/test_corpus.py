"""Operators on training text. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm import jaccard_join, language_id, mixing, nn_descent, packing, quality, sharding, toxicity, warc
from skein.llm.components import connected_components
from skein.llm.exact_topk import exact_top_k

WORDS = {"en": "the of and house river stone bright walking under window".split(),
         "fr": "le être où maison rivière pierre déjà fenêtre sous après".split()}
DOCS = "doc_id long, text string, lang string, source string, score int"


def docs(spark, rows):
    """Documents with an extra column whose name results also use."""
    return spark.createDataFrame([(i, *r, None, None, None)[:5] if len(r) < 4 else (i, *r) for i, r in enumerate(rows)], DOCS)


def prose(seed, lang="en", words=60):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def test_language_id(spark):
    rows = docs(spark, [(prose(i, lang), lang) for i in range(30) for lang in WORDS] + [(None, "en"), ("", "fr"), ("12 34 !", None), (prose(1), None)])
    model = language_id.fit(rows)
    got = language_id.predict(rows, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:60]] == [r.lang for r in got[:60]]
    assert [r.lang_pred for r in got[60:]] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got) and "source" in got[0]
    assert {r.lang_pred for r in language_id.predict(rows, language_id.fit(rows.limit(0))).collect()} == {"und"}


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = docs(spark, [(prose(i),) for i in range(5)] + [(None,)])
    assert corpus_pipeline.drop_unknown_language(spark, rows, "").count() == 6


def test_quality_and_empty_inputs(spark):
    rows = docs(spark, [(prose(i),) if i % 2 else (" ".join(["$$$ BUY!!"] * (5 + i)),) for i in range(80)] + [(None,), ("",)])
    measured = quality.with_statistics(rows)
    labelled = measured.withColumn("quality", F.when(F.col("doc_id") < 60, F.col("doc_id") % 2))
    got = [r.score for r in quality.predict(measured, quality.fit(labelled)).orderBy("doc_id").collect()]
    assert all((s >= 0.7) == bool(i % 2) for i, s in enumerate(got[:80])) and all(0 <= s <= 1 for s in got)
    assert {r.score for r in quality.predict(measured, quality.fit(labelled.limit(0))).collect()} == {0.5}


def test_isotonic_is_monotone_and_keeps_the_mean():
    means, sizes = np.array([0.1, 0.5, 0.2, 0.9, 0.8]), np.array([1, 2, 2, 1, 3])
    got = quality.isotonic(means, sizes)
    assert (np.diff(got) >= 0).all() and np.isclose((got * sizes).sum(), (means * sizes).sum())


def test_toxicity(spark):
    rows = docs(spark, [(prose(i) + (" you grumblefink! " if i % 3 == 0 else " you ") + prose(i + 900),) for i in range(240)] + [(None,)])
    labelled = rows.withColumn("toxic", F.when(F.col("doc_id") < 180, (F.col("doc_id") % 3 == 0).cast("int")))
    got = [r.score for r in toxicity.predict(rows, toxicity.fit(labelled)).orderBy("doc_id").collect()]
    assert all((s >= 0.5) == (i % 3 == 0) for i, s in enumerate(got[:240])) and 0 <= got[240] < 0.5
    assert toxicity.predict(rows, toxicity.fit(labelled.limit(0))).first().score == 0.5


def similar(texts):
    """Components by comparing all pairs of exact shingle sets."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), t or "")) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    found = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            found[i] = found[j] = min(found[i], found[j])
    return [(i, len(s), found[i]) for i, s in enumerate(sets)]


def test_jaccard_join_equals_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "One", "one two", "é É", "É é", "a b c d e", "A b C d e"]
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 40, 150]))]
        for copy in range(rng.choice([1, 3, 9])):
            changed = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                changed[rng.randrange(len(base))] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
    got = jaccard_join.similar_documents(docs(spark, [(t,) for t in texts])).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == similar(texts)
    assert jaccard_join.similar_documents(docs(spark, [(None,)]).limit(0)).count() == 0


def test_jaccard_join_of_texts_that_share_passages(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "EARLY", 2)  # so that some pairs first meet beyond these groups
    rng = random.Random(7)
    passages = [" ".join(f"p{rng.randrange(3000)}" for _ in range(30)) for _ in range(9)]
    texts = [" ".join(rng.sample(passages[f:f + 6], rng.choice([3, 4, 5, 6]))) for f in range(4) for _ in range(35)]
    texts += [" ".join([*passages[:6], f"x{i}", f"y{i}"]) for i in range(20)] + texts[:9]
    want = similar(texts)
    assert 20 < len({c for _, _, c in want}) < len(texts) - 20
    got = jaccard_join.similar_documents(docs(spark, [(t,) for t in texts])).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (900, 900)], "a long, b long"))
    got = {r.node: r.label for r in connected_components(links).collect()}
    assert len(got) == 203 and len({got[i] for i in range(201)}) == 1 and got[900] == got[901] != got[0]


def test_mix_meets_targets(spark):
    rows = [(prose(i, words=1 + i * 7 % 90), None, f"s{i % 4}" if i % 9 else None, None) for i in range(400)] + [(None, None, "s0", None), ("", None, "s9", None)]
    got = mixing.mix_sources(docs(spark, rows)).toPandas()
    assert len(got) == len(rows) and (got["taken"] == got["size"] * got["copies"]).all() and got["copies"].between(0, 3).all()
    sources = got.assign(source=[rows[i][2] or "~" for i in got["doc_id"]]).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(sources["taken"] - sources["target"]) <= 1).all() and (sources["source_size"] == sources["size"]).all()
    assert abs(sources["target"].sum() - got["size"].sum()) < 1e-6
    again = mixing.mix_sources(docs(spark, rows).repartition(7)).toPandas()
    assert got.sort_values("doc_id", ignore_index=True).equals(again.sort_values("doc_id", ignore_index=True))
    assert mixing.mix_sources(docs(spark, rows[:1]).limit(0)).count() == 0


@pytest.mark.parametrize("count", [500, 5000])
def test_mix_keeps_the_share_of_every_length(count):
    rng = np.random.default_rng(3)
    sizes, there = np.unique(rng.lognormal(5.5, 0.9, count).astype(int) + 20, return_counts=True)
    total = int((sizes * there).sum())
    plans = [mixing._plan_source(pd.DataFrame({"source": "a", "size": sizes, "n": there, "target": 0.36 * total}), seed) for seed in (1, 2)]
    for plan in plans:
        assert (plan["extra"] <= plan["n"]).all() and abs((plan["extra"] * plan["size"]).sum() - 0.36 * total) <= 1
        fifths = plan.groupby(np.minimum(4, (plan["n"].cumsum() - 1) * 5 // count))[["extra", "n"]].sum()
        assert (fifths["extra"] / fifths["n"]).between(0.26, 0.46).all()
    assert (plans[0]["extra"] != plans[1]["extra"]).any()  # the seed decides


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["d"] == 0 and np.isclose(got["b"] + got["c"], 1980) and np.isclose(got["b"], 2 * got["c"])


def test_packing_round_trip(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [None, "", "It's 12 stones—déjà\x85vu\x1cx", prose(1, words=9000), *[prose(i, words=i * 37 % 900) for i in range(120)]]
    cut = packing.pieces(docs(spark, [(t,) for t in texts]), path).cache()
    got = packing.pack(cut).toPandas()
    plain = Tokenizer.from_file(path)
    import zlib
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = got[got["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    got = got.sort_values(["sequence_id", "offset"])
    assert (got["offset"] == got.groupby("sequence_id")["length"].cumsum() - got["length"]).all()
    assert got.groupby("sequence_id")["length"].sum().max() <= 4096
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 4096) + 1


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_is_never_worse_than_best_fit(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(20, 101, 60), minlength=101)
    packed = packing.complete_bins(counts, 100)
    used = np.zeros_like(counts)
    for lengths, times in packed:
        assert sum(lengths) <= 100
        np.add.at(used, list(lengths), times)
    assert (used == counts).all() and sum(n for _, n in packed) <= len(packing.best_fit(counts, 100))


def test_archives_round_trip(spark):
    same = "<p>" + "à" * 200
    html = [None, "", "short", "short", same, same, same, "x\r\n\r\nWARC/1.1\r\n" * 300, "ü" * 5000]
    pages = spark.createDataFrame([(i + 1, f"http://x/{i}\n é" if i % 2 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.payload_chunks(pages, "page_id", "html", "url", chunk_bytes=999)), chunk_bytes=1000)
    got = {int(r.record): r for r in warc.payload_index(chunks).collect()}
    for i, text in enumerate(html, 1):
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {6: "5", 7: "5"}
    back = b"".join(bytes(r.data) for r in chunks.where("record = '9'").orderBy("chunk").collect())
    assert back.decode() == html[8]
    assert warc.write_archives(warc.payload_chunks(pages.limit(0), "page_id", "html")).count() == 0


def test_archive_index_is_spread_over_tasks(spark):
    # Half of the pages are copies of one, the others are stored records of their own.
    pages = spark.range(800).selectExpr("id AS page_id", "repeat(if(id % 2 = 0, 'copy', cast(id AS string)), 100) AS html").repartition(4)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = warc.payload_index(warc.read_archives(warc.write_archives(warc.payload_chunks(pages, "page_id", "html"))))
        held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == 800 and max(held) <= 300
        assert found.where("record_type = 'revisit' AND refers_to = '0' AND payload_bytes = 400").count() == 399
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_shards_keep_their_limit(spark):
    rows = [(i % 50 if i % 3 else 7, "x" * (i % 40), i) for i in range(3000)] + [(5000, "y" * 900, 0), (5001, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bytes int")
    got = sharding.assign_shards(table, limit=500).toPandas()
    sizes = got.groupby("shard").agg(total=("bytes", "sum"), stated=("shard_bytes", "first"), rows=("bytes", "size"), depth=("depth", "first"))
    assert len(got) == len(rows) and (sizes["total"] == sizes["stated"]).all()
    assert ((sizes["total"] <= 500) | (sizes["rows"] == 1)).all()
    assert (sizes.index.str.len() == sizes["depth"]).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(table.limit(0)).count() == 0


def vectors(spark, n, width=8):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=width), 2)]) for i in range(n)]
    odd = [None, [], [0.0] * width, [float("nan")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("inf")] * width, rows[0][1], rows[0][1], [1.0, 2.0]]
    return rows, spark.createDataFrame(pd.DataFrame({"vec_id": [*range(n + len(odd))], "embedding": [v for _, v in rows] + odd}), "vec_id long, embedding array<double>")


def brute(rows, of, k, change=lambda v: v):
    values = {i: change(np.array(v)) for i, v in rows}
    found = {}
    for i, v in values.items():
        if i % of == 0:
            found[i] = sorted(((-float(v @ w), j) for j, w in values.items() if j != i and len(w) == len(v)))[:k]
    return found


def test_exact_top_k_equals_sorting(spark):
    rows, table = vectors(spark, 300)
    usable = rows + [(302, [0.0] * 8), (306, rows[0][1]), (307, rows[0][1]), (308, [1.0, 2.0])]
    got = exact_top_k(table, F.col("vec_id") % 50 == 0, 5).toPandas()
    want = brute(usable, 50, 5, lambda v: np.floor(256 * v))
    assert {q: list(zip(-g["score"], g["vec_id"])) for q, g in got.sort_values("rank").groupby("query_id")} == want
    few = exact_top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, 5).collect()
    assert [r.rank for r in few] == [1, 2]
    assert exact_top_k(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_nearest_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "LEAF", 64)  # several leaves, so that the graph has to be built in rounds
    rows, table = vectors(spark, 1500)
    got = nn_descent.nearest(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    want = brute(rows + [(1506, rows[0][1]), (1507, rows[0][1]), (1508, [1.0, 2.0])], 20, 10)
    hits = [len({j for _, j in want[q]} & set(g["vec_id"])) / 10 for q, g in got.groupby("query_id")]
    assert len(hits) == len(want) and np.mean(hits) >= 0.9
    assert (got.sort_values(["query_id", "rank"]).groupby("query_id")["score"].diff().dropna() <= 0).all()
    assert nn_descent.nearest(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_search_follows_a_long_chain(spark):
    """Points along an arc whose graph links only direct neighbours: the best point is 14 hops away."""
    angles = [0.05 * i for i in range(15)]
    nodes = spark.createDataFrame([(i, [float(np.cos(a)) * (1 + i), float(np.sin(a))]) for i, a in enumerate(angles)], "node long, v array<double>")
    graph = spark.createDataFrame([(i, j, 0.0, 1) for i in range(15) for j in (i - 1, i + 1) if 0 <= j < 15], "node long, other long, score double, place int")
    found = nn_descent._search(graph, nodes, nodes.where("node = 0").toPandas(), 3)
    assert found.orderBy(F.desc("score")).first().node == 14


def test_graph_is_built_until_it_settles(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "LEAF", 32)  # small leaves, so that most neighbours are found by meetings
    monkeypatch.setattr(nn_descent, "TREES", 2)
    monkeypatch.setattr(nn_descent, "NEIGHBOURS", 10)
    monkeypatch.setattr(nn_descent, "MEETING", 10)
    points = np.random.default_rng(5).normal(size=(1500, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "node long, v array<double>").cache()
    graph = nn_descent.build_graph(nodes).toPandas()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    want = np.argsort(-scores, axis=1)[:, :10]
    hits = [len(set(want[i]) & set(g["other"])) / 10 for i, g in graph.groupby("node")]
    assert len(hits) == 1500 and np.mean(hits) >= 0.95


def test_word_by_word_ids_equal_those_of_whole_texts():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    some = random.Random(3)
    signs = list("abAZé ßß'.,!<|>-_03 ̸̱́İſ½²ª™…‍×日١ \n")
    texts = ["don't, it's. x's's! 3.14, <|endoftext|>, <|STARTOFTEXT|>. ÉCOLE, Straße! K̸; ...a.,b., 日本、a. ×, ÷!", ""]
    texts += ["".join(some.choices(signs, k=60)) for _ in range(3000)]
    whole = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert tokenizer.encode([t.encode() for t in texts]) == [np.array([*x.ids, packing.END_ID], "<u4").tobytes() for x in whole]


def test_texts_without_words_are_mixed_in_once(spark):
    rows = docs(spark, [(prose(i), None, "a" if i % 4 else "b", 1) for i in range(40)] + [(None, None, "a", 1), ("  ", None, "b", 1), ("", None, None, 1)])
    got = mixing.mix_sources(rows).where("size = 0").collect()
    assert [(r.copies, r.taken) for r in got] == [(1, 0)] * 3
