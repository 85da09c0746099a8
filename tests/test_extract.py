"""Answer validation, metric merging and page extraction, against the same queries written in SQL and edge cases."""

import pytest
from pyspark.sql import functions as F

from shelfscan.operators import extract

CASES = [
    (extract.validate_books_job, extract.VALIDATE_BOOKS_SQL),
    (extract.merge_metrics_job, extract.MERGE_METRICS_SQL),
    (extract.metric_discrepancies_job, extract.METRIC_DISCREPANCIES_SQL),
    (extract.normalize_ratings_job, extract.NORMALIZE_RATINGS_SQL),
    (extract.validate_categories_job, extract.VALIDATE_CATEGORIES_SQL),
    (extract.extracted_books_job, extract.EXTRACT_BOOKS_SQL),
    (extract.rejected_extractions_job, extract.REJECTED_EXTRACTIONS_SQL),
    (extract.frontier_outcomes_job, extract.FRONTIER_OUTCOMES_SQL),
    (extract.categorized_books_job, extract.CATEGORIZE_BOOKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, oracle, job, sql, scale):
    root = f"{data_root.rstrip('/')}/{scale}"
    oracle(job(spark, root), root, sql)


def _responses(spark, rows):
    # Made-up model answers for the test.
    return spark.createDataFrame(
        [(i, task, None, page, None, body) for i, (task, page, body) in enumerate(rows, 1)],
        "response_id long, task string, subject string, page_id long, received_at timestamp, body string"
    ).withColumn("received_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))


def test_core_answer_checks(spark):
    rows = [("core", 1, "{}"), ("core", 2, "oops"), ("core", 3, '{"title": "A", "page_count": "300"}'),
            ("core", 4, '{"title": "B", "page_count": 300.5}'), ("core", 5, '{"title": ""}'),
            ("core", 6, '{"title": 12345}'), ("core", 7, '{"title": "C", "keywords": "x, y"}'),
            ("core", 8, '{"title": "D", "is_bestseller": "false", "rating_score": 84, "page_count": 300.0}'),
            ("core", 9, '```json\n{"title": "E"}\n```')]
    got = {r["page_id"]: r for r in extract.validate_books(_responses(spark, rows)).collect()}
    assert got[1]["reject_reason"] == "no_title"
    assert got[2]["reject_reason"] == "bad_json"
    assert got[3]["reject_reason"] is None and got[3]["page_count"] == 300
    assert got[4]["reject_reason"] == "bad_type"
    assert got[5]["reject_reason"] is None and got[5]["title"] == ""
    assert got[6]["reject_reason"] == "bad_type"
    assert got[7]["reject_reason"] == "bad_type"
    assert (got[8]["is_bestseller"], got[8]["rating_score"], got[8]["page_count"]) == (False, 4.2, 300)
    assert got[9]["reject_reason"] == "bad_json" and got[9]["title"] is None


def test_metric_merge_truth_table(spark):
    rows = [("core", 1, '{"title": "a", "review_count": 0}'), ("metrics", 1, '{"review_count": 7}'),
            ("core", 2, '{"title": "b", "review_count": null}'), ("metrics", 2, '{"review_count": 7}'),
            ("core", 3, '{"title": "c"}'), ("metrics", 3, "not json"),
            ("core", 4, "[1, 2]"), ("metrics", 4, '{"review_count": 1}')]
    responses = _responses(spark, rows)
    merged = {r["page_id"]: r for r in extract.merge_metrics(responses).collect()}
    assert merged[1]["review_count"] == 0 and merged[2]["review_count"] == 7
    assert merged[3]["review_count"] is None and merged[3]["is_bestseller"] is False
    assert 4 not in merged
    gaps = [(r["page_id"], r["field"], r["core_value"], r["sidecar_value"])
            for r in extract.metric_discrepancies(responses).collect()]
    assert gaps == [(1, "review_count", 0.0, 7.0)]


def test_newest_answer_wins(spark):
    responses = _responses(spark, [("core", 1, '{"title": "old"}'), ("core", 1, '{"title": "new"}')])
    responses = responses.withColumn(
        "received_at", F.when(F.col("response_id") == 2, F.to_timestamp(F.lit("2025-02-01"))).otherwise(
            F.col("received_at")))
    bodies = extract.chosen_bodies(responses).collect()
    assert [r["core_body"] for r in bodies] == ['{"title": "new"}']
