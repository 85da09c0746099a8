"""Product-page parsing and overview text jobs, against the same queries written in SQL and hand-made cases."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscan.functions.html_prune import prune_and_render
from shelfscan.functions.parse import has_bestseller_badge, normalize_rating, parse_count, price_values
from shelfscan.functions.text import compact_lines, short_overview
from shelfscan.operators import pages

CASES = [
    (pages.blocked_pages_job, pages.BLOCKED_PAGES_SQL),
    (pages.bestseller_badges_job, pages.BESTSELLER_BADGES_SQL),
    (pages.parse_counts_job, pages.PARSE_COUNTS_SQL),
    (pages.parse_prices_job, pages.PARSE_PRICES_SQL),
    (pages.compact_lines_job, pages.COMPACT_LINES_SQL),
    (pages.short_overview_job, pages.SHORT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, oracle, job, sql, scale):
    root = f"{data_root.rstrip('/')}/{scale}"
    oracle(job(spark, root), root, sql)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_count_examples(spark):
    assert _eval(spark, ["5,5tr", "1,2k", "2m", "1.234", "12", "2.5K"], parse_count) == [
        5500000, 1200, 2000000, 1234, 12, 2500]


def test_price_examples(spark):
    got = _eval(spark, ["150.000 đ 120.000 đ", "Giá 99.000₫ (12 đánh giá)", "no price"], price_values)
    assert got == [[150000, 120000], [99000], []]


def test_badge_examples(spark):
    decomposed = "BÁN CHẠY"
    got = _eval(spark, ["BÁN CHẠY", "Top 100", "Top 10 sách", "best seller!", decomposed, "Bán chạynhất"],
                has_bestseller_badge)
    assert got == [True, False, True, True, True, False]


def test_rating_examples(spark):
    got = _eval(spark, [None, 5.0, 8.4, 10.0, 84.0, 3.25], normalize_rating, "double")
    assert got == [None, 5.0, 4.2, 5.0, 4.2, 3.3]


def test_compact_and_short(spark):
    text = "  One.\t\r\n\n Two!  \nThree? Four. Five"
    assert _eval(spark, [text], compact_lines) == ["One.\nTwo!\nThree? Four. Five"]
    assert _eval(spark, [text, "Just one", "", "3.5 stars. Fine"], short_overview) == [
        "One.\t\r\n\n Two!  \nThree?", "Just one", "", "3.5 stars. Fine"]


def test_prune_nested_menu():
    pruned, md = prune_and_render('<body><div class="menu"><div>a</div>b</div><p>c</p></body>')
    assert pruned == "<p>c</p>"
    assert md.strip() == "c"


def test_markdown_shapes():
    html = ('<html><head><title>x</title><script>var t="</p>";</script></head><body><header>h</header>'
            '<h1>Title</h1><img src="a.jpg"><br><ul><li>one</li><li>two</li></ul>'
            '<table><tr><th>Tác giả</th><td>Ann</td></tr><tr><th>Số trang</th><td>300</td></tr></table>'
            '<a href="/x">link text</a><footer>f</footer></body></html>')
    _, md = prune_and_render(html)
    lines = [line.strip() for line in md.splitlines() if line.strip()]
    assert lines[0] == "# Title"
    assert "- one" in lines and "- two" in lines
    assert "| Tác giả | Ann |" in lines and "| Số trang | 300 |" in lines
    assert "link text" in lines and not any("h" == line or "f" == line for line in lines)


def test_page_jobs_run(spark, data_root):
    root = f"{data_root.rstrip('/')}/sf0.001"
    md = pages.page_markdown_job(spark, root).collect()
    text = pages.page_text_job(spark, root).collect()
    assert md and all(len(r["markdown"]) <= 15000 for r in md)
    assert text and all(len(r["text"]) <= 8000 for r in text)
    assert not any("</p>" in r["text"] for r in text)


def test_long_pages_are_rendered_a_few_at_a_time():
    html = "<body><p>" + "word " * 200_000 + "</p></body>"
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array([html] * 5 + [None])], names=["page_id", "html"])
    done = list(pages._prune_batches(iter([batch])))
    assert max(out.num_rows for out in done) <= 3
    assert [row["page_id"] for out in done for row in out.to_pylist()] == list(range(6))
