"""Quality rules, collocations and ranked search on small tables, compared with plain Python.

All texts here are invented for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from shelfscan.llm import phrases, quality_rules, ranked_search

#: The columns after lang clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, words string, id int, count string, size int, score string"
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def table(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (8 - len(row))) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "of", "Été", "blue", "whale", "sea,", "sang;", "low.", "x" * 30, "漢字", "A|B", "#tag", "and\x0b", "\x0c\tfar", "near\n", "-\nend"]
    texts = [" ".join(rng.choices(words, rng.sample(range(1, 40), len(words)), k=rng.randint(1, 90))) for _ in range(400)]
    texts += ["the blue whale sang low and far " * 9, "one line here\n" * 5 + "\n \n", "THE BLUE WHALE!", "nospace" * 30_000, "blue whale " * 20_000]
    found = [(k, text, ("en", "fr", None)[k % 3]) for k, text in enumerate(texts)]
    return found + [(900, None, "en"), (901, "", None), (902, " \n\t", "xx"), (None, "the blue whale", "en"), found[0], found[0], (903, "A" * 20, "")]


def word_measures(text: str | None):
    words = re.findall(f"[^{BLANKS}]+", text or "")
    windows = collections.defaultdict(list)
    for k in range(len(words) - 7):
        windows[tuple(words[k:k + 8])].append(k)
    repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures(spark, rows):
    got = quality_rules.apply_rules(table(spark, rows)).collect()
    want = collections.Counter((doc_id, *word_measures(text)) for doc_id, text, _ in rows)
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    for r in got:
        assert ("too few words" in r.broken_rules) == (r.n_words < 20)
        assert ("repeated words" in r.broken_rules) == (100 * r.n_repeat_words > 30 * r.n_words)
        assert ("symbols" in r.broken_rules) == (100 * r.n_symbols > 10 * r.n_words)


def test_rules_tell_prose_from_junk(spark):
    prose = "The boats came back late in the evening, and all of them were full of fish that nobody wanted to buy at that price. " * 2
    texts = {1: prose.replace("late", "early", 1), 2: prose.upper(), 3: "home | shop | news | about | login | " * 6, 4: "word " * 90,
             5: "\n".join(f"- entry {k} of the list in it" for k in range(30)), 6: "\n".join(f"the story {k} of a town goes..." for k in range(30))}
    got = {r.doc_id: r.broken_rules for r in quality_rules.apply_rules(table(spark, [(k, text, "en") for k, text in texts.items()]), quality_rules.STYLE_RULES).collect()}
    assert got[1] == [] and got[2] == ["capitals", "no stop words"] and got[3] == ["symbols", "no stop words"]
    assert got[4] == ["no stop words"] and got[5] == ["list items"] and got[6] == ["cut-off lines"]
    assert quality_rules.apply_rules(table(spark, [(1, "a", None)]), ()).first().broken_rules == []
    assert quality_rules.apply_rules(table(spark, [])).count() == 0


def test_rules_run_without_python_or_shuffle(spark, rows):
    plan = quality_rules.apply_rules(table(spark, rows).coalesce(1))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "InArrow" not in plan


def best_phrases(rows, least, longest=4, cover=80, top=2000):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes["und" if lang is None else lang] += len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[k:k + size])] += 1
    found = []
    for lang, seen in counts.items():
        chosen = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[k:k + size] for p, a in chosen.items() for size in range(2, len(p)) for k in range(len(p) - size + 1)
                  if 100 * a >= cover * seen[p[k:k + size]]}
        ranked = []
        for p in chosen.keys() - inside:
            score, k = min((2_000_000 * seen[p] // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -seen[p], " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("least,longest,top", [(30, 4, 2000), (3, 4, 25), (5, 2, 2000), (2, 6, 2000)])
def test_phrases(spark, rows, least, longest, top):
    got = phrases.mine_phrases(table(spark, rows).repartition(3), least, longest, top=top).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, least, longest, top=top)


def test_phrases_with_a_full_filter(spark, rows, monkeypatch):
    """A filter too small to tell phrases apart costs time, not results."""
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    assert sorted(map(tuple, phrases.mine_phrases(table(spark, rows), 8).collect())) == best_phrases(rows, 8)
    assert phrases.mine_phrases(table(spark, [])).count() == 0


def best_documents(rows, items, near=10):
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    docs = [(doc_id, collections.Counter(terms(text))) for doc_id, text, *_ in rows if doc_id is not None]
    documents, total = sum(1 for _, held in docs if held), sum(sum(held.values()) for _, held in docs)
    holders = collections.Counter(term for _, held in docs for term in held)
    queries = collections.defaultdict(set)
    for item_id, text in items:
        if item_id is not None:
            queries[item_id] |= set(terms(text))
    found = []
    for item_id, query in queries.items():
        weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1))) for term in query}
        scores = []
        for doc_id, held in docs:
            norm = 10 + 90 * sum(held.values()) * documents // total
            scores.append((-sum(weight[t] * (10**9 * held[t] // (1000 * held[t] + 8 * norm)) for t in query & held.keys()), doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:near], 1)]
    return sorted(found)


def test_ranked_search(spark, rows, monkeypatch):
    rng = random.Random(5)
    words = "the of blue whale sea sang low 漢字 tag ÉTÉ b far near end unseen".split()
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for k in range(60)]
    items += [(70, None), (71, "!?"), (72, "unseen"), (None, "blue whale"), (3, "far end"), items[0]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = best_documents(rows, items)
    assert sorted(map(tuple, ranked_search.rank_documents(table(spark, rows).repartition(3), benchmark).collect())) == want
    monkeypatch.setattr(ranked_search, "PLAN_QUERIES", 7)
    assert sorted(map(tuple, ranked_search.rank_documents(table(spark, rows), benchmark).collect())) == want
    assert ranked_search.rank_documents(table(spark, []), benchmark).count() == 0
    assert ranked_search.rank_documents(table(spark, rows), benchmark.limit(0)).count() == 0


def test_sharing_plan_adds_each_term_once():
    import numpy as np

    rng = np.random.default_rng(2)
    queries = {k: np.unique(rng.integers(1, 40, 12)).astype(np.uint64) for k in range(50)}
    plan = ranked_search.SharingPlan(queries)
    values = rng.integers(0, 1000, (len(plan.terms), 5))
    row = {term: k for k, term in enumerate(plan.terms.tolist())}
    want = [values[[row[t] for t in queries[k].tolist()]].sum(axis=0) for k in plan.ids]
    assert (plan.scores(values) == np.stack(want)).all()
    assert plan.joins and sum(map(len, plan.nodes)) < sum(map(len, queries.values()))
