"""Valid HTML and JSON that stored pages and answers seldom hold. All texts are invented for the tests."""

import pytest
from pyspark.sql import functions as F

from shelfscan.functions.html_prune import prune_and_render
from shelfscan.functions.json_fields import parse_body
from shelfscan.functions.parse import has_bestseller_badge, price_values
from shelfscan.functions.text import visible_text
from shelfscan.operators.explore import catalog_kpis, price_bounds, price_drops, seller_spread
from shelfscan.operators.fields import extract_demand_metrics
from shelfscan.operators.catalog import clean_books
from shelfscan.operators.links import listing_links


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize("body, whole", [
    ('{"title": "a"}', True), (' {"a": [1, {"b": 2}]} \n', True), ('{"title": "a"} trailing prose', False),
    ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1', False), ('{"a": 1}]', False), ("", False)])
def test_only_whole_json(spark, body, whole):
    assert one(spark, body, lambda x: parse_body(x).isNotNull()) is whole


def test_entities_and_prices(spark):
    assert one(spark, "<p>B&aacute;n ch&#7841;y &#x1EA1; &amp;lt; &nope; &</p>", visible_text).strip() == "Bán chạy ạ &lt; &nope; &"
    assert one(spark, "<b>B&aacute;n ch&#7841;y</b>", lambda x: has_bestseller_badge(visible_text(x)))
    assert one(spark, "150.000&nbsp;₫", lambda x: price_values(visible_text(x))) == [150000]


def test_omitted_tags():
    html, markdown = prune_and_render("<html><head><title>t</title><body title='a \"b\"'><h1>Name</h1><p title='x \"y\"'>text")
    assert "# Name" in markdown and "text" in markdown and 'title="x &quot;y&quot;"' in html
    _, markdown = prune_and_render("<table><tr><td>a<td>b<tr><td>c</table><p>after")
    assert "| a | b |" in markdown and "| c |" in markdown and "after" in markdown


def test_anchor_forms(spark):
    pages = spark.createDataFrame([(1, "https://shop/list", """<a class=product-image href=/a.html>x</a>
        <a title="a > b" class="product-image" href='/b.html'>y</a><a class="other" href="/c.html">z</a>""")], "page_id long, url string, html string")
    sites = spark.createDataFrame([("s", '{"domain": "shop", "seed_urls": ["https://shop/list"], "selectors": {"book_link": "a.product-image"}}')], "site string, config string")
    assert [r.href for r in listing_links(pages, sites).orderBy("pos").collect()] == ["/a.html", "/b.html"]


def test_late_text_counts(spark):
    pages = spark.createDataFrame([(1, "<p>" + "word " * 9000 + "4.5/5 Best Seller</p>")], "page_id long, html string")
    row = extract_demand_metrics(pages).first()
    assert (row.rating_score, row.is_bestseller) == (4.5, True)


def test_median_rounds_half_up(spark):
    for low, high, want in ((3.8, 3.9, 3.9), (0.6, 0.7, 0.7), (2.3, 2.4, 2.4), (3.3, 3.4, 3.4)):
        rows = spark.createDataFrame([(low, True), (high, False)], "rating_score double, is_bestseller boolean")
        assert catalog_kpis(rows).first().median_rating == want


def test_unused_columns_are_not_read(spark, data_root):
    books = clean_books(spark.read.parquet(f"{data_root}/sf0.001/book_observations.parquet"))
    plan = price_bounds(books)._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan and "author" not in plan


def test_hot_title(spark):
    rows = spark.sql("""select if(id % 3 = 0, 'hot', concat('t', id % 7)) title, timestamp_seconds(1700000000 + id) extracted_at,
                        1000 - id % 10 current_price_vnd, id seq from range(3000)""")
    rows = rows.union(rows.where("seq > 2990"))
    drops = {r.title: (r.previous_price_vnd, r.current_price_vnd) for r in price_drops(rows).collect()}
    assert drops["hot"] == (996, 993)
    spread = {r.title: (r.observations, r.spread_vnd) for r in seller_spread(rows).collect()}
    assert spread["hot"] == (1000, 9)
