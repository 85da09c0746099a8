"""Stages of the training corpus: which rows stay, and what they leave on disk."""

import os

import corpus_pipeline
from shelfscan.llm import ngram_join
from shelfscan.llm.common import scratch, stored
from shelfscan.session import work_root

SCHEMA = "doc_id long, text string, lang string"


def test_near_duplicate_filter_keeps_one_row_a_group_and_moves_no_texts(spark):
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(1, words, "en"), (2, words + " more", "en"), (3, "another text", "en"), (3, "another text", "en"),
            (4, None, None), (None, "no id", "en"), (None, "no id", "en")]
    kept = corpus_pipeline.near_duplicate_filter(spark, stored(spark.createDataFrame(rows, SCHEMA), "documents"), "")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[2], rows[4], rows[5]], key=repr)


def test_scratch_removes_the_tables_of_a_stage(spark):
    before = set(os.listdir(work_root(spark)))  # other tests share the folder
    folders = lambda: {name for name in os.listdir(work_root(spark)) if name.startswith("scratch-")} - before
    with scratch(spark):
        passing = stored(spark.range(5), "scratch-passing")
        result = stored(passing, "scratch-result", [])
        assert len(folders()) == 2
    assert [name.rsplit("-", 1)[0] for name in folders()] == ["scratch-result"]
    assert result.count() == 5


def test_groups_of_candidates_are_not_compared_in_full(spark, monkeypatch):
    """Ten equal sets, and two that only resemble each other."""
    compared, similar = [], ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    sets = [(k, list(range(40))) for k in range(10)] + [(k, list(range(100, 140))) for k in (10, 11)]
    pairs = [(a, b) for b in range(12) for a in range(b)]
    groups = ngram_join.pair_groups(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(sets, "node long, shingles array<long>"),
                                    spark.createDataFrame([], "a long, b long"), 75, [])
    assert {r.node: r.component for r in groups.collect()} == {**{k: 0 for k in range(1, 10)}, 11: 10}
    assert compared == [11, 19]
