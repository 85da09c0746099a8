"""Link discovery jobs against the same queries written in SQL, plus the URL normalization examples."""

import pytest
from pyspark.sql import functions as F

from shelfscan.functions.parse import normalize_url
from shelfscan.operators import links

CASES = [
    (links.site_seeds_job, links.SITE_SEEDS_SQL),
    (links.listing_links_job, links.LISTING_LINKS_SQL),
    (links.link_diagnostics_job, links.LINK_DIAGNOSTICS_SQL),
    (links.seed_link_counts_job, links.SEED_LINK_COUNTS_SQL),
    (links.normalize_urls_job, links.NORMALIZE_URLS_SQL),
    (links.discover_links_job, links.DISCOVER_LINKS_SQL),
    (links.discover_new_links_job, links.DISCOVER_NEW_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, oracle, job, sql, scale):
    root = f"{data_root.rstrip('/')}/{scale}"
    oracle(job(spark, root), root, sql)


def test_normalize_url_examples(spark):
    rows = [("/a-p1.html?x=1", "https://shop.example/a-p1.html"), ("/a#f?x=1", "https://shop.example/a#f"),
            ("a.html", "a.html"), ("//cdn.example/x", "https://cdn.example/x"),
            ("https://shop.example/b.html?spid=3", "https://shop.example/b.html")]
    df = spark.createDataFrame(rows, "href string, expected string")
    got = df.select(normalize_url(F.col("href"), F.lit("shop.example")).alias("url"), "expected").collect()
    assert all(r["url"] == r["expected"] for r in got), got


def test_rule_forms_on_small_page(spark):
    html = ('<html><head><title>Shop</title></head><body>'
            '<a href="/x-p1.html?spid=1" class="product-image lazy">a</a>'
            "<a class='product-image' href='/y-2.html'>b</a>"
            '<a href="">empty</a><a>none</a><a href="/z-p3.html">c</a>'
            '<script>var s = "<a href=\'/hidden-p9.html\'>";</script></body></html>')
    pages = spark.createDataFrame([(1, "https://s.example/list", html)], "page_id long, url string, html string")
    sites = spark.createDataFrame(
        [("by_href", '{"domain": "s.example", "seed_urls": ["https://s.example/list"],'
                     ' "selectors": {"book_link": "a[href*=\'-p\'][href*=\'.html\']"}}')],
        "site string, config string")
    got = [tuple(r) for r in links.listing_links(pages, sites).orderBy("pos").collect()]
    assert got == [(1, 1, "/x-p1.html?spid=1"), (1, 2, "/z-p3.html")]
    by_class = sites.withColumn("config", F.regexp_replace("config", r"a\[href.*\]", "a.product-image"))
    got = [r["href"] for r in links.listing_links(pages, by_class).orderBy("pos").collect()]
    assert got == ["/x-p1.html?spid=1", "/y-2.html"]


def test_site_file_reads_like_the_site_table(spark, tmp_path):
    # A made-up site file in the crawler's layout: site name -> config.
    doc = {"shop": {"domain": "shop.example", "seed_urls": ["https://shop.example/a", "https://shop.example/b"],
                    "selectors": {"book_link": "a.product-image", "next_page_button": "a.next"}},
           "other": {"domain": "other.example", "seed_urls": ["https://other.example/c"],
                     "selectors": {"book_link": "a[href*='-p'][href*='.html']"}}}
    import json

    from shelfscan.sources.sites import read_site_file, site_seeds

    path = tmp_path / "sites.json"
    path.write_text(json.dumps(doc, indent=2))
    rows = sorted(tuple(r) for r in site_seeds(read_site_file(spark, str(path))).collect())
    assert rows == [("other", "other.example", "https://other.example/c", "a[href*='-p'][href*='.html']", None),
                    ("shop", "shop.example", "https://shop.example/a", "a.product-image", "a.next"),
                    ("shop", "shop.example", "https://shop.example/b", "a.product-image", "a.next")]
