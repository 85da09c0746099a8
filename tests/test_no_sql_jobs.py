"""Jobs without an SQL equivalent: checked by brute force, round trips or stated properties."""

import json
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscan.functions import inference
from shelfscan.functions.inference import heading_model, infer_json
from shelfscan.operators import catalog as cat
from shelfscan.operators import explore, fields, insights, pages


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_is_within_one_percent_of_rank(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    approx = explore.approx_catalog_kpis_job(spark, root).first()
    exact = explore.catalog_kpis_job(spark, root).first()
    assert (approx["books"], approx["bestsellers"], approx["max_rating"], approx["min_rating"]) == (
        exact["books"], exact["bestsellers"], exact["max_rating"], exact["min_rating"])
    ratings = sorted(r[0] for r in cat.load_master_catalog(spark, root).where("rating_score > 0")
                     .select("rating_score").collect())
    n = len(ratings)
    window = ratings[max(0, int((n - 1) / 2 - 0.01 * n) - 1): int((n - 1) / 2 + 0.01 * n) + 2]
    assert any(round(v + 1e-9, 1) == approx["median_rating"] for v in window)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_build_insights_matches_sql(spark, data_root, oracle, scale):
    root = f"{data_root}/{scale}"
    built = insights.build_insights_job(spark, root).persist()
    oracle(built.drop("insight_id"), root, insights.BUILD_INSIGHTS_SQL)
    ids = [r["insight_id"] for r in built.collect()]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)


def test_infer_json_turns_failures_into_empty_objects(spark):
    prompts = spark.createDataFrame([(1, "# Alpha\nbody"), (2, "no heading"), (3, None)], "k long, p string")
    got = {r["k"]: r["response"] for r in infer_json(prompts, F.col("p"), heading_model, ["k"], 2).collect()}
    assert json.loads(got[1]) == {"title": "Alpha"} and got[2] == "{}" and got[3] == "{}"


def _render(row):
    """Made-up product page in the stored pages' layout, for the round trip."""
    badge = "Bán chạy" if row["best"] else ""
    table = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in row["labels"])
    return ('<!DOCTYPE html><html><head><title>{t} | shop</title><script>var t="</p>";</script></head><body>'
            '<header id="header"><div class="menu"><a href="/">Home</a></div></header><nav>x</nav><main>'
            '<h1 class="product-title">{t}</h1><img src="a.jpg"><br><div class="rating">{r} ({c})</div>'
            '<div class="badge">{b}</div><span class="price-current">{cur}</span><span class="price-old">{std}</span>'
            '<table class="spec">{table}</table><div class="keywords">Từ khóa: {kw}</div>'
            '<div class="description"><h2>Giới thiệu sách</h2><p>{ov}</p></div></main><footer>f</footer></body></html>'
            ).format(t=row["title"], r=row["rating"], c=row["count"], b=badge, cur=row["cur"], std=row["std"],
                     table=table, kw=row["kw"], ov=row["overview"])


def test_book_fields_round_trip(spark):
    rows = [
        dict(title="Quê Nhà", best=True, rating="8.4/10", count="1,2k đánh giá", cur="121.000 ₫", std="154.000 ₫",
             labels=[("Tác giả", "An Nhiên"), ("Nhà xuất bản", "NXB Trẻ"), ("Ngày xuất bản", "05/2020"),
                     ("Loại bìa", "Bìa mềm"), ("Số trang", "320")],
             kw="văn học, lịch sử", overview="One. Two! Three? Four."),
        dict(title="Sea Ledger", best=False, rating="4.5/5", count="12 reviews", cur="99.000đ", std="99.000đ",
             labels=[("Author", "Bo Lin"), ("Pages", "88")], kw="sea", overview="Short."),
    ]
    page_rows = [(i, f"https://shop.example/p{i}.html", _render(r)) for i, r in enumerate(rows, 1)]
    df = spark.createDataFrame(page_rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in fields.extract_book_fields(df).collect()}
    a, b = got[1], got[2]
    assert (a["title"], a["author"], a["publisher"], a["publish_date"], a["cover_type"], a["page_count"]) == (
        "Quê Nhà", "An Nhiên", "NXB Trẻ", "05/2020", "Bìa mềm", 320)
    assert (a["standard_price_vnd"], a["current_price_vnd"], a["rating_score"], a["review_count"],
            a["is_bestseller"]) == (154000, 121000, 4.2, 1200, True)
    assert a["keywords"] == ["văn học", "lịch sử"] and a["overview"] == "One. Two! Three?"
    assert (b["title"], b["author"], b["publisher"], b["page_count"], b["standard_price_vnd"],
            b["current_price_vnd"], b["rating_score"], b["review_count"], b["is_bestseller"]) == (
        "Sea Ledger", "Bo Lin", None, 88, 99000, 99000, 4.5, 12, False)
    metrics = {r["page_id"]: r for r in fields.extract_demand_metrics(df).collect()}
    assert (metrics[1]["rating_score"], metrics[1]["review_count"], metrics[1]["is_bestseller"]) == (4.2, 1200, True)


def test_page_text_and_pruning_properties(spark, data_root):
    root = f"{data_root}/sf0.01"
    stored = pages._pages(spark, root)
    pruned = pages.prune_boilerplate(stored).collect()
    assert pruned and not any(re.search(r"<(script|style|nav|footer|header|aside|iframe|svg|img)\b", r["pruned_html"])
                              for r in pruned)
    md = pages.page_markdown(stored).collect()
    assert all("<" not in line for r in md for line in r["markdown"].splitlines() if line.startswith("#"))
    text = pages.page_text(stored).collect()
    assert all(len(r["text"]) <= 8000 and "var t=" not in r["text"] for r in text)


def test_long_prompts_are_answered_a_few_at_a_time():
    prompts = ["# Title\n" + "word " * 200_000] * 5 + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(prompts)], names=["k", "_prompt"])
    done = list(inference._ask(heading_model, ["k", "response"])(iter([batch])))
    assert max(out.num_rows for out in done) <= 3
    assert [tuple(row.values()) for out in done for row in out.to_pylist()] == [(k, '{"title": "Title"}') for k in range(5)] + [(5, "{}")]
