"""Each training-data operator on small tables, compared with plain Python.

All texts here are invented for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import decontamination, language_id, line_dedup, lm_scoring, mixing, neighbours, ngram_join, quality, sharding, token_counts
from shelfscan.llm.components import components
from shelfscan.llm.words import shingle_hashes, word_hashes

#: The columns text2, shard, size and key clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, size string, key int, shard string"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (7 - len(row))) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1, 200).split()
    edited = lambda k: " ".join("changed" if i == k else w for i, w in enumerate(base))
    rows = [(1, " ".join(base), "b"), (2, edited(20), "b"), (3, edited(150).upper(), "a"), (4, " ".join(base), "a"),
            (5, None, None), (6, "", "a"), (7, " \n\t ", "b"), (8, "two words", "a"), (9, "Two\x0bWORDS", "b"), (10, prose(2, 30_000), "c"),
            (11, prose(3, 50), "c"), (11, prose(3, 50), "c"), (12, "É" * 5 + "\n" + "a shared line\nown 12", "d"), (13, "  A SHARED line\t\nown 13", "d")]
    return rows


def test_word_hashes_follow_words():
    text = "One two,\x0bTWO two, \x00x É é".encode()
    found = word_hashes(text)
    names = text.lower().split()
    assert len(found) == len(names)
    assert [[a == b for b in found] for a in found] == [[a == b for b in names] for a in names]
    long = (prose(4, 300_000)).encode()
    assert (word_hashes(long) == np.concatenate([word_hashes(x) for x in (long[:long.index(b" ", 900)], long[long.index(b" ", 900):])])).all()
    assert len(shingle_hashes(found[:0])) == 0 and len(shingle_hashes(found[:3])) == 1 and len(shingle_hashes(found)) == len(found) - 4


def brute_groups(rows, percent=75):
    sets = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        words = words_of(text)
        width = min(5, len(words))
        sets[doc_id].append({tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets for x in sets[a] for y in sets[b] if x and a < b and 100 * len(x & y) >= percent * len(x | y)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {doc_id: ({len(x) for x in sets[doc_id]}, group[doc_id]) for doc_id in sets}


def test_near_duplicates(spark, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for size in (5, 6, 9, 24, 60, 400):
        start = prose(size, size).split()
        for k in range(12):
            for _ in range(rng.randint(0, 2)):
                start[rng.randrange(len(start))] = f"new{rng.randrange(99)}"
            rows.append((100 * size + k, " ".join(start)))
    got = ngram_join.near_duplicates(table(spark, rows)).collect()
    want = brute_groups(rows)
    assert len(got) == len(rows)
    assert all(r.n_shingles in want[r.doc_id][0] and r.component_id == want[r.doc_id][1] for r in got)


def edited(rng: random.Random, words: list[str], times: int) -> list[str]:
    """``words`` with new ones, made up for the test, in ``times`` places."""
    words = list(words)
    for place in rng.sample(range(len(words)), times):
        words[place] = f"new{rng.randrange(10**9)}"
    return words


def test_near_duplicates_in_large_groups(spark):
    """Copies that are near their origin but not each other, copies of copies, and versions in a chain."""
    rng = random.Random(8)
    passage = edited(rng, ["x"] * 40, 40)  # shared by all texts
    origin, other = (passage + edited(rng, ["x"] * 80, 80) for _ in range(2))
    texts = [origin, *(edited(rng, origin, 3) for _ in range(300))]
    texts += [edited(rng, texts[1 + k % 20], 3) for k in range(200)]
    for _ in range(200):
        other = edited(rng, other, 2)
        texts.append(other)
    texts += [passage + edited(rng, ["x"] * 80, 80) for _ in range(100)]
    rng.shuffle(texts)
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    want = brute_groups(rows)
    got = ngram_join.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc_id: group for doc_id, (_, group) in want.items()}


def test_near_duplicates_among_form_letters(spark):
    """Letters of one template, similar only if they share a name, and edited copies of a text that isn't there."""
    rng = random.Random(9)
    template, lost = (edited(rng, ["x"] * size, size) for size in (21, 60))
    texts = [[*template, f"name{rng.randrange(900)}", *edited(rng, ["x"] * 2, 2)] for _ in range(1300)]
    texts += [edited(rng, lost, 2) for _ in range(150)]
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    want = brute_groups(rows)
    got = ngram_join.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc_id: group for doc_id, (_, group) in want.items()}


def test_copies_with_different_edits_are_not_all_compared(spark):
    """Copies of one text that each changed six other places are no candidates of each other; those that share five of them are."""
    rng, rows = random.Random(5), []
    for copy in range(300):
        places = rng.sample(range(30), 6)
        for node, last in ((copy, places[5]), (copy + 1000, rng.choice([p for p in range(30) if p not in places])))[:2 if copy < 10 else 1]:
            edits = [(p, copy) for p in places[:5]] + [(last, node)]
            diff = [5 * p + i for p, _ in edits for i in range(5)] + [1000 + 5 * (30 * who + p) + i for p, who in edits for i in range(5)]
            rows.append((1, node, node, node, 150, diff, len(diff) * 175 - 150 * 25))
    members = spark.createDataFrame(rows, "crowd long, row long, node long, group long, n int, diff array<long>, weight long")
    parts = collections.defaultdict(set)
    for row in ngram_join.rare_differences(members, 75).collect():
        parts[row["shingle"], row["lower"], row["upper"]].add(row["node"])
    pairs = {pair for nodes in parts.values() for pair in itertools.combinations(sorted(nodes), 2)}
    assert {(copy, copy + 1000) for copy in range(10)} <= pairs
    assert len(pairs) < len(rows)


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(table(spark, [])).count() == 0
    row = ngram_join.near_duplicates(table(spark, [(None, "a text without an id")])).first()
    assert (row.doc_id, row.n_shingles, row.component_id) == (None, 1, None)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (99, 100)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 61)} | {(100, 99)}


def test_mix(spark, odd_rows):
    rng = random.Random(6)
    rows = odd_rows + [(1000 + k, "word " * rng.randint(1, 40), rng.choice("abbbbbbb")) for k in range(12_000)]
    got = mixing.mix_sources(table(spark, rows)).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    assert sorted(got) == sorted(mixing.mix_sources(table(spark, rows).repartition(3)).collect())
    source = {doc_id: s for doc_id, _, s, *_ in rows}
    taken, target = collections.Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
        assert r["size"] == len(words_of(dict((a, b) for a, b, *_ in rows)[r.doc_id])) if r.doc_id < 14 else True
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in "ab")
    assert mixing.mix_sources(table(spark, [])).count() == 0
    mixed = mixing.apply_mix(table(spark, rows))
    assert mixed.columns == table(spark, []).columns and mixed.count() == sum(r.copies for r in got)


def test_source_targets():
    assert mixing.source_targets([10, 10, 10]) == [5, 10, 15]
    assert mixing.source_targets([1, 100, 1]) == pytest.approx([3, 96, 3])
    assert mixing.source_targets([0, 4]) == [0, 4]


def test_balanced_block_keeps_totals():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 50, 3000).astype(float)
    done = mixing.balance_block(np.full(3000, 0.3), sizes, 1, False)
    assert ((done > 0) & (done < 1)).sum() <= 2 + 6 * mixing.HELD_BACK  # six magnitudes
    assert done.sum() == pytest.approx(900) and done @ sizes == pytest.approx(0.3 * sizes.sum())


def test_mix_lands_near_every_target(spark, data_root):
    """Long documents are left undecided as often as short ones, which then make up for them."""
    rng = random.Random(3)
    rows = [(k, "word " * int(2 ** rng.uniform(1, 12)), f"s{k % 5}") for k in range(1500)]
    for docs, near in ((table(spark, rows), 0.001), (spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), 0.01)):
        mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
        for r in mixed.groupBy("source").agg(F.sum(F.expr("size * copies")).alias("taken"), F.first("target").alias("target")).collect():
            assert r.taken == pytest.approx(r.target, rel=near)


def test_shards(spark, odd_rows):
    rows = odd_rows + [(k, "x") for k in range(100, 4100)] + [(None, None)]
    got = sharding.place_records(table(spark, rows)).collect()
    assert len(got) == len(rows)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    text = {doc_id: (t or "").encode() for doc_id, t, *_ in rows}
    assert all((r["size"], r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) for r in got)
    heavy = sharding.assign_shards(table(spark, rows).select("doc_id"), (1.0, 3.0)).groupBy("shard").count().collect()
    assert dict(map(tuple, heavy))[1] / len(rows) == pytest.approx(0.75, abs=0.04)


def test_token_counts(spark, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = odd_rows + [(20, "It's 2024 <|endoftext|> a<|startoftext|>b"), (21, "é ́x y z \x1c\x85 ΑΣ ﬁ 漢字!!")]
    got = token_counts.count_tokens(table(spark, rows), path).collect()
    want = collections.Counter((d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for d, t, *_ in rows)
    assert collections.Counter(map(tuple, got)) == want


def test_line_dedup(spark, odd_rows):
    rows = odd_rows + [(30, "a shared line\na shared line"), (None, "a shared line")]
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        want[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert collections.Counter(map(tuple, line_dedup.dedup_lines(table(spark, rows)).collect())) == want
    thrice = line_dedup.dedup_lines(table(spark, rows), min_documents=4).collect()
    assert sum(r.n_dropped for r in thrice) == 0


def test_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.identify_language_job(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    rows = table(spark, [(1, None), (2, ""), (3, "123 !!"), (4, "a")])
    assert {r.lang_pred for r in language_id.identify_language(rows.where("doc_id < 4"), {"en": b"the and of"}).collect()} == {"und"}
    assert language_id.learn_dictionaries(rows) == {}
    assert {r.lang_pred for r in language_id.identify_language(rows, {}).collect()} == {"und"}


def test_language_is_learned_from_all_parts_of_a_text(spark):
    header = "the same header " * 2000
    docs = table(spark, [(1, header + "zebra " * 6000 + "giraffe " * 3000, None, "en"), (2, "short", None, "en"), (3, None, None, "en"), (4, "x", None, None)])
    sample = language_id.learn_dictionaries(docs)["en"]
    assert b"header" in sample and b"zebra" in sample and b"giraffe" in sample and b"s" in sample
    assert len(sample) <= language_id.DICTIONARY_BYTES


def test_columns_that_clash_stay(spark):
    docs = table(spark, [(k, prose(k, 40)) for k in range(30)]).selectExpr(
        "*", "'a' as leaks", "'b' as found", "'c' as new", "'d' as log_ratio").drop("shard").withColumn("Shard", F.lit("e"))
    benchmark = spark.createDataFrame([(1, prose(3, 40))], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int")
    for result, new in ((decontamination.find_leaks(docs, benchmark), "leaks_"), (sharding.assign_shards(docs), "shard_"), (quality.select_quality(docs, labels), "log_ratio_")):
        assert result.columns == [*docs.columns, new]
        assert {tuple(r)[-5:] for r in result.select(*docs.columns).collect()} == {("a", "b", "c", "d", "e")}


def test_quality(spark):
    rows = [(k, prose(k % 97, 60) + (" vile" if k % 10 == 0 else "")) for k in range(4000)] + [(5000, None), (5001, "")]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, 1, int(k % 10 == 0)) for k in range(0, 4000, 2)] + [(None, 1, 0), (7000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_quality(docs, labels).collect()}
    assert kept == {k for k, *_ in rows if k % 10 or k == 5000}
    assert quality.select_quality(docs, labels.limit(0)).count() == len(rows)
    assert quality.select_quality(docs.limit(0), labels).count() == 0


def test_quality_with_few_labels_and_a_small_language(spark):
    """Unlabelled documents with rude words, made up for the test, go also where few labels teach them."""
    rng = random.Random(12)
    common = {"big": prose(70, 300).split(), "small": [f"{w}q" for w in prose(71, 300).split()]}
    def text(lang, rude):
        return " ".join(rng.choices(common[lang], k=40) + [f"rude{lang}{k}" for k in range(3) if rude])
    rows = [(k, text("big" if k // 5 % 5 else "small", k % 5 == 0)) for k in range(600)]
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_quality(table(spark, rows), labels).collect()}
    bad, good = ({k for k in range(200, 600) if (k % 5 == 0) == rude} for rude in (True, False))
    assert not bad & kept and len(good & kept) >= 0.97 * len(good)


def test_resample_takes_the_asked_number(spark):
    scored = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0.0).alias("log_ratio"))
    assert [quality.resample(scored, k).count() for k in (0, 1, 1234, 5000)] == [0, 1, 1234, 5000]


def test_resample_follows_the_weights(spark):
    """The shares kept at each log ratio are those of the same sampling done in plain numpy."""
    levels, count = np.array([-6.0, -3.5, -3.0, -2.5, -2.0, 1.0]), 4000
    scored = spark.range(len(levels) * count).select(F.col("id").alias("doc_id"), F.array(*map(F.lit, levels.tolist()))[(F.col("id") % len(levels)).cast("int")].alias("log_ratio"))
    size = quality.sample_size(scored)
    assert size == pytest.approx(count * np.exp(quality.SHARPNESS * np.minimum(levels - quality.AGAINST, 0)).sum(), abs=1)
    got = {r.log_ratio: r["count"] / count for r in quality.resample(scored, size).groupBy("log_ratio").count().collect()}
    keys = np.repeat(levels, count) * quality.SHARPNESS + np.random.default_rng(1).gumbel(size=len(levels) * count)
    chosen = np.repeat(levels, count)[np.argsort(-keys)[:size]]
    for level in levels.tolist():
        assert got.get(level, 0) == pytest.approx((chosen == level).mean() * size / count, abs=0.04)
    assert 0.05 < got[-3.0] < got[-2.5] < 0.95


def test_feature_ratios_follow_document_counts(spark):
    """Ratios are those of trusted to raw documents, counted in plain Python."""
    rows = [(k, " ".join(w for w, step in (("common", 1), ("vile", 5), ("rare", 40), ("clean", 3)) if k % step == 0 and not (w == "clean" and k % 5 == 0))) for k in range(1, 601)]
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(1, 401)], "doc_id long, quality int, toxic int")
    ratios = quality.learn_ratios(table(spark, rows), labels)
    held = [{tuple(column) for column in quality.features(text.encode()).T.tolist()} for _, text in rows]
    good, bad = ([k for k in range(400) if ((k + 1) % 5 == 0) == is_bad] for is_bad in (False, True))
    weigh = lambda counted: sum(len(held[k]) for k in counted)
    share = weigh(good) / (weigh(range(600)) + quality.BAD_WEIGHT * weigh(bad))
    for word in ("common", "vile", "rare", "clean"):
        feature = tuple(quality.features(word.encode())[:, 0].tolist())
        trusted, against, raw = (sum(feature in held[k] for k in group) for group in (good, bad, range(600)))
        want = np.log((trusted + 1) / ((raw + quality.BAD_WEIGHT * against) * share + 1)) if against else 0
        assert ratios[list(feature)] == pytest.approx([want if abs(want) >= quality.NOISE else 0] * 3, abs=1e-5)


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((40, 16))[rng.integers(0, 40, 1500)] + 0.3 * rng.standard_normal((1500, 16))).astype(np.float32)
    points[700:900] = points[700]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0, 2.0]), (2005, []), (None, [1.0] * 16), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 2000")).collect()
    exact, hits = points.astype(float), 0
    by = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        by[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(np.linalg.norm(exact[r.vec_id] - exact[r.query_id]), abs=1e-12)
    assert set(by) == set(range(0, 1500, 50)) and {len(x) for x in by.values()} == {10}
    for query, found in by.items():
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = [k for k in np.lexsort((np.arange(1500), away)) if k != query][:10]
        hits += len(set(want) & set(found))
    assert hits / len(got) >= 0.9 and by[750] == list(range(700, 710))


def test_scores(spark, odd_rows):
    rows = odd_rows + [(100 + k, prose(k % 30, 80)) for k in range(300)]
    train = [r for r in rows if r[0] % 7]
    model = lm_scoring.learn_model(table(spark, train))
    got = lm_scoring.score_texts(table(spark, rows), model).collect()
    counts = collections.Counter(w for _, text, *_ in train for w in [*words_of(text), None])
    total = sum(counts.values())
    text = {r[0]: [*words_of(r[1]), None] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        words = text[r.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    whole = {(r.doc_id, round(r.score, 6)) for r in got}
    limit, lm_scoring.SEGMENT_BYTES = lm_scoring.SEGMENT_BYTES, 100_000
    try:
        assert {(r.doc_id, round(r.score, 6)) for r in lm_scoring.score_texts(table(spark, rows), model).collect()} == whole
    finally:
        lm_scoring.SEGMENT_BYTES = limit
    empty = lm_scoring.score_texts(table(spark, rows[:1]), lm_scoring.learn_model(table(spark, []))).first()
    assert (empty.train_tokens, empty.n_known) == (0, 0)


def test_scoring_keeps_no_copies_of_texts(spark, monkeypatch):
    """However many segments the texts make, only what was looked up for them is written."""
    written, write = [], lm_scoring.stored
    monkeypatch.setattr(lm_scoring, "stored", lambda df, *more: written.append(df.columns) or write(df, *more))
    monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", 10_000)
    docs = table(spark, [(k, prose(k, 80)) for k in range(300)])
    assert lm_scoring.score_texts(docs, lm_scoring.learn_model(docs)).count() == 300
    assert len(written) == 2 and not any("text" in columns for columns in written)


def test_next_words_add_up_to_one(spark):
    rng = random.Random(7)
    words = prose(60, 200).split()
    train = [(k, " ".join(w for _ in range(20) for w in (rng.choice(words[:4]), rng.choice(words)))) for k in range(200)]
    model = lm_scoring.learn_model(table(spark, train))
    known = sorted({w for _, text in train for w in text.split()})
    contexts = words[:4]
    texts = [*known, "unseen", *(f"{c} {w}" for c in contexts for w in [*known, "unseen"])]
    score = {texts[r.doc_id]: r.score for r in lm_scoring.score_texts(table(spark, list(enumerate(texts))), model).collect()}
    counts = collections.Counter(w for _, text in train for w in text.split())
    total = sum(counts.values()) + len(train)
    alone = lambda w: np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 2)))
    for c in contexts:
        after = sum(10 ** (score[f"{c} {w}"] - score[w] + alone(w) - alone(c)) for w in [*known, "unseen"])
        assert after + 10 ** (score[c] - alone(c)) == pytest.approx(1, abs=0.02)


def test_leaks(spark, odd_rows):
    items = {k: prose(900 + k, 12 + k) for k in range(40)} | {50: "too short", 51: "exactly five words in here"}
    rows, want = list(odd_rows), set()
    for k, item in items.items():
        words = item.split()
        if k == 50:
            continue
        rows.append((200 + k, f"{prose(k, k)} {item.upper()} {prose(k + 50, 9)}"))
        want.add((200 + k, k))
        if len(words) > 40:
            rows.append((300 + k, " ".join([prose(k, 31), *words[:20], "changed", *words[21:]])))
            want.add((300 + k, k))
        rows.append((400 + k, " ".join([prose(k + 80, 30), *words[:len(words) // 2], prose(k + 70, 30)])))
    benchmark = spark.createDataFrame([*items.items(), (None, "no id"), (60, None)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), benchmark)
    assert found.columns == [*table(spark, []).columns, "leaks"] and found.count() == len(rows)
    assert {(r.doc_id, r.leak.item_id) for r in found.select("doc_id", F.explode("leaks").alias("leak")).collect()} == want
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_with_another_edge_word_at_every_alignment():
    for size in range(10, 17):
        words = prose(600 + size, size).split()
        index = decontamination.ItemIndex([(1, " ".join(words).encode())])
        for before in range(6):
            for passage in (["changed", *words[1:]], [*words[:-1], "changed"]):
                text = " ".join([*prose(before, before).split(), *passage, prose(7, 9)])
                assert [x["item_id"] for x in index.matches(text.encode(), 5, 0.75)] == [1]


def test_kept_lines_digest(spark, data_root):
    row = line_dedup.dedup_lines_job(spark, f"{data_root}/sf0.001").where("n_dropped = 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
