"""Catalog model jobs against the same queries written in SQL, and hand-worked cases."""

import pytest

from shelfscan.operators import catalog

SCALES = ["sf0.001", "sf0.01"]

CASES = [
    (catalog.latest_observations_job, catalog.LATEST_OBSERVATIONS_SQL),
    (catalog.clean_books_job, catalog.CLEAN_BOOKS_SQL),
    (catalog.author_dim_job, catalog.AUTHOR_DIM_SQL),
    (catalog.publisher_dim_job, catalog.PUBLISHER_DIM_SQL),
    (catalog.keyword_dim_job, catalog.KEYWORD_DIM_SQL),
    (catalog.keyword_bridge_job, catalog.KEYWORD_BRIDGE_SQL),
    (catalog.keyword_lists_job, catalog.KEYWORD_LISTS_SQL),
    (catalog.book_facts_job, catalog.BOOK_FACTS_SQL),
    (catalog.master_catalog_job, catalog.MASTER_CATALOG_SQL),
    (catalog.surrogate_keys_job, catalog.SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_matches_sql(spark, data_root, oracle, job, sql, scale):
    root = f"{data_root}/{scale}" if scale != "odd" else f"{data_root.rstrip('/')}/odd"
    oracle(job(spark, root), root, sql)
