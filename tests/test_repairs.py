"""Rare inputs that once broke a job. All pages and answers here are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfscan.functions.inference import infer_json, infer_once
from shelfscan.functions.parse import price_values
from shelfscan.operators import fields, links
from shelfscan.plans import classification, extraction
from shelfscan.session import new_output_dir
from shelfscan.sources.tables import TableStore, read_table


def test_links_of_a_page_with_a_huge_tag(spark, data_root):
    configs = read_table(spark, f"{data_root}/sf0.001", "site_configs")
    seeds = links.site_seeds(configs).where("book_link like '%-p%'")
    html = f"<a {' ' * 200_000} href='/one-p1.html'>x</a><a title='{'y' * 200_000}' href='/two-p2.html'>z</a>"
    page = seeds.limit(1).select(F.lit(1).cast("long").alias("page_id"), F.col("seed_url").alias("url"), F.current_timestamp().alias("fetched_at"), F.lit(html).alias("html"))
    assert [r.href for r in links.listing_links(page, configs).orderBy("pos").collect()] == ["/one-p1.html", "/two-p2.html"]


def test_dong_sign_before_a_letter(spark):
    text = spark.createDataFrame([("120.000₫Giảm 99.000đ (12 đánh giá)",)], "t string")
    assert text.select(price_values("t")).first()[0] == [120000, 99000]


def test_first_of_two_labels_for_one_field_counts(spark):
    html = "<h1>T</h1><table><tr><td>Author</td><td>Ann</td></tr><tr><td>Tác giả</td><td>Bao</td></tr><tr><td>Pages</td><td>12</td></tr></table>"
    page = spark.createDataFrame([(1, "u", datetime.datetime(2025, 1, 1), html)], "page_id long, url string, fetched_at timestamp, html string")
    row = fields.extract_book_fields(page).first()
    assert (row.title, row.author, row.page_count, row.publisher) == ("T", "Ann", 12, None)


def test_second_extraction_finds_nothing_pending(spark, data_root):
    store = TableStore(spark, f"{data_root}/sf0.01", new_output_dir(spark, "twice"))
    assert extraction.extract_pending(store).count() > 0
    assert extraction.extract_pending(store).count() == 0


def test_model_is_asked_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt):
        calls.add(1)
        return None if prompt == "odd" else f'{{"n": {len(prompt)}}}'

    store = TableStore(spark, "unused", new_output_dir(spark, "answers"))
    rows = spark.createDataFrame([(1, "aa"), (2, "aa"), (3, "odd"), (4, None), (5, "")], "k long, p string")
    ask = lambda some: {r.k: r.response for r in infer_once(store, some, F.col("p"), model, ["k"]).collect()}
    assert ask(rows.where("k < 3")) == {1: '{"n": 2}', 2: '{"n": 2}'} and calls.value == 1
    want = {1: '{"n": 2}', 2: '{"n": 2}', 3: "{}", 4: "{}", 5: '{"n": 0}'}
    assert ask(rows) == want and calls.value == 3
    assert ask(rows) == want and calls.value == 3
    assert infer_json(rows.where("k = 3"), F.col("p"), model, ["k"]).first().response == "{}"


@pytest.mark.parametrize("common", [1, 50, 10_000])
def test_common_words_are_weighed_like_others(spark, monkeypatch, common):
    monkeypatch.setattr(classification, "COMMON", common)
    tokens = spark.createDataFrame([(k, word) for k in range(200) for word in ("the", f"w{k % 40}")] + [(7, "unknown")], "book_id long, token string")
    lexicon = spark.createDataFrame([("the", "1", 0.5), ("the", "2", 0.1)] + [(f"w{k}", "2", float(k)) for k in range(30)], "token string, udc_code string, weight double")
    got = classification.term_weights(tokens, lexicon)
    assert sorted(map(str, got.collect())) == sorted(map(str, tokens.join(lexicon, "token").select(*got.columns).collect()))
