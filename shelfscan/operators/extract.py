"""Extraction: check stored model answers, merge the two extractors, accept or reject each page.

Model answers are JSON text in ``ai_responses``. For each product page the newest
``core`` answer (13 book fields) and ``metrics`` answer (rating, reviews,
bestseller) are chosen; a page with no answer of a task counts as ``{}``. Core
fields must have the observation types; the demand metrics take the core value
unless it is NULL, else the metrics value.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions import json_fields as J
from shelfscan.functions.parse import normalize_rating
from shelfscan.functions.text import is_challenge_title, page_title, strip_ws, visible_text
from shelfscan.operators.catalog import CLEAN_BOOKS_CTE, KNOWN_CODES, load_clean_books
from shelfscan.operators.common import latest_by, now_literal, rows_where, time_after
from shelfscan.operators.frontier import frontier_state
from shelfscan.operators.gaps import uncategorized_books
from shelfscan.sources.tables import read_table

STRING_FIELDS = ["title", "author", "publisher", "publish_date", "cover_type", "overview"]
INTEGER_FIELDS = ["page_count", "standard_price_vnd", "current_price_vnd", "review_count"]
CORE_FIELDS = ["title", "author", "publisher", "publish_date", "cover_type", "page_count", "standard_price_vnd",
               "current_price_vnd", "overview", "keywords", "rating_score", "review_count", "is_bestseller"]
OBSERVATION_FIELDS = ["title", "author", "publisher", "publish_date", "cover_type", "page_count",
                      "standard_price_vnd", "current_price_vnd", "overview", "keywords", "extracted_at",
                      "rating_score", "review_count", "is_bestseller"]
METRICS = ["rating_score", "review_count", "is_bestseller"]
# Reject reasons, in the order they are tested.
REJECT_REASONS = ["no_page", "blocked", "empty_text", "bad_json", "bad_type", "no_title"]


def core_fields(v: Column) -> dict[str, J.Typed]:
    """The 13 core fields with the observation types (digit strings count as integers)."""
    out = {name: J.string_field(J.field(v, name)) for name in STRING_FIELDS}
    out.update({name: J.lenient_integer_field(J.field(v, name)) for name in INTEGER_FIELDS})
    out["rating_score"] = J.number_field(J.field(v, "rating_score"))
    out["keywords"] = J.string_list_field(J.field(v, "keywords"))
    out["is_bestseller"] = J.boolean_field(J.field(v, "is_bestseller"))
    return out


def metric_fields(v: Column) -> dict[str, Column]:
    """Demand metrics read strictly: a value of another type is NULL."""
    return {"rating_score": J.number_field(J.field(v, "rating_score")).value,
            "review_count": J.integral_number_field(J.field(v, "review_count")).value,
            "is_bestseller": J.boolean_field(J.field(v, "is_bestseller")).value}


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & F.coalesce(c, F.lit(False))
    return out


def chosen_bodies(responses: DataFrame) -> DataFrame:
    """Per page: the newest core and metrics answer bodies (received_at, then response_id)."""
    answers = responses.where(F.col("task").isin("core", "metrics") & F.col("page_id").isNotNull())
    order = F.struct("received_at", "response_id")
    return answers.groupBy("page_id").agg(
        F.max_by("body", F.when(F.col("task") == "core", order)).alias("core_body"),
        F.max_by("body", F.when(F.col("task") == "metrics", order)).alias("metrics_body"))


def validate_books(responses: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """Every core answer with its typed fields and normalized rating, or a reject reason."""
    core = responses.where(F.col("task") == "core").select("response_id", "page_id",
                                                           J.parse_body("body").alias("_v"))
    v = F.col("_v")
    fields = core_fields(v)
    reason = (F.when(~J.is_object(v), F.lit("bad_json"))
              .when(~_all([f.ok for f in fields.values()]), F.lit("bad_type"))
              .when(fields["title"].value.isNull(), F.lit("no_title")))
    staged = core.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    values = {name: F.when(ok, f.value) for name, f in fields.items()}
    values["rating_score"] = F.when(ok, normalize_rating(fields["rating_score"].value))
    values["extracted_at"] = F.when(ok, now_literal(now))
    return staged.select("response_id", "page_id", *[values[n].alias(n) for n in OBSERVATION_FIELDS],
                         "reject_reason")


def _merged_metrics(core: dict[str, Column], sidecar: dict[str, Column]) -> dict[str, Column]:
    merged = {name: F.coalesce(core[name], sidecar[name]) for name in METRICS}
    merged["is_bestseller"] = F.coalesce(merged["is_bestseller"], F.lit(False))
    return merged


def _parsed_pairs(responses: DataFrame) -> DataFrame:
    """Pages whose chosen core answer is a JSON object, with both parsed answers (metrics default ``{}``)."""
    bodies = chosen_bodies(responses).select(
        "page_id", J.parse_body("core_body").alias("_c"), J.parse_body("metrics_body").alias("_m"))
    empty = F.parse_json(F.lit("{}"))
    return bodies.select(rows_where(J.is_object(F.col("_c")), F.col("page_id").alias("page_id"),
                                    F.col("_c").alias("_c"),
                                    F.when(J.is_object(F.col("_m")), F.col("_m")).otherwise(empty).alias("_m")))


def merge_metrics(responses: DataFrame) -> DataFrame:
    """Per page: each demand metric from the core answer unless NULL, else from the metrics answer."""
    pairs = _parsed_pairs(responses)
    merged = _merged_metrics(metric_fields(F.col("_c")), metric_fields(F.col("_m")))
    return pairs.select("page_id", *[merged[n].alias(n) for n in METRICS])


def metric_discrepancies(responses: DataFrame) -> DataFrame:
    """One row per page and metric where both answers have a value and the values differ."""
    pairs = _parsed_pairs(responses)
    core, side = metric_fields(F.col("_c")), metric_fields(F.col("_m"))
    entries = F.array(*[F.struct(F.lit(n).alias("field"), core[n].cast("double").alias("core_value"),
                                 side[n].cast("double").alias("sidecar_value")) for n in METRICS])
    rows = pairs.select("page_id", F.inline(entries))
    return rows.where(F.col("core_value").isNotNull() & F.col("sidecar_value").isNotNull()
                      & (F.col("core_value") != F.col("sidecar_value")))


def normalize_ratings(responses: DataFrame) -> DataFrame:
    """Every core or metrics answer's numeric rating, raw and on a five-point scale."""
    answers = responses.where(F.col("task").isin("core", "metrics")).select(
        "response_id", J.parse_body("body").alias("_v"))
    raw = J.number_field(J.field(F.col("_v"), "rating_score")).value
    rated = answers.select("response_id", F.when(J.is_object(F.col("_v")), raw).alias("raw_rating"))
    return rated.select(rows_where(F.col("raw_rating").isNotNull(), F.col("response_id").alias("response_id"),
                                   F.col("raw_rating").alias("raw_rating"),
                                   normalize_rating("raw_rating").alias("rating")))


def validate_categories(responses: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """Every classification answer, accepted when its code is a non-empty string and its name a string or NULL."""
    answers = responses.where(F.col("task") == "category").select(
        "response_id", F.col("subject").alias("book_id"), J.parse_body("body").alias("_v"))
    v = F.col("_v")
    code, name = J.field(v, "udc_code"), J.field(v, "udc_name")
    code_text = F.try_variant_get(code, "$", "string")
    accepted = F.coalesce(J.is_object(v) & (J.kind(code) == "STRING") & (code_text != "")
                          & (name.isNull() | J.kind(name).isin("STRING", "VOID")), F.lit(False))
    return answers.select(
        "response_id", "book_id",
        F.when(accepted, code_text).alias("udc_code"),
        F.when(accepted, F.try_variant_get(name, "$", "string")).alias("udc_name"),
        now_literal(now).alias("categorized_at"),
        F.when(accepted, code_text.isin(KNOWN_CODES)).alias("known_code"),
        accepted.alias("accepted"))


def judge_snapshots(snapshots: DataFrame, extracted_at: Column) -> DataFrame:
    """Accept or reject page snapshots joined to their chosen answer bodies.

    Input columns: ``page_id`` (NULL when there is no snapshot), ``html``, ``core_body``,
    ``metrics_body`` and any pass-through columns. Adds ``reject_reason`` (NULL when
    accepted) and the 14 observation fields, filled only for accepted rows.
    """
    empty = F.lit("{}")
    staged = (snapshots.withColumn("_c", J.parse_body(F.coalesce("core_body", empty)))
              .withColumn("_m", J.parse_body(F.coalesce("metrics_body", empty))))
    c, m, html = F.col("_c"), F.col("_m"), F.col("html")
    fields = core_fields(c)
    merged = _merged_metrics({n: fields[n].value for n in METRICS}, metric_fields(m))
    reason = (F.when(F.col("page_id").isNull(), F.lit("no_page"))
              .when(is_challenge_title(page_title(html)), F.lit("blocked"))
              .when(html.isNull() | (strip_ws(visible_text(html)) == ""), F.lit("empty_text"))
              .when(~J.is_object(c) | ~J.is_object(m), F.lit("bad_json"))
              .when(~_all([f.ok for f in fields.values()]), F.lit("bad_type"))
              .when(fields["title"].value.isNull(), F.lit("no_title")))
    judged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    values = {n: F.when(ok, fields[n].value) for n in CORE_FIELDS}
    values.update({n: F.when(ok, merged[n]) for n in METRICS})
    values["rating_score"] = F.when(ok, normalize_rating(merged["rating_score"]))
    values["extracted_at"] = F.when(ok, extracted_at)
    keep = [c for c in snapshots.columns if c not in ("html", "core_body", "metrics_body")]
    return judged.select(*keep, "reject_reason", *[values[n].alias(n) for n in OBSERVATION_FIELDS])


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """Per URL the newest snapshot's page id (fetched_at, then page_id); HTML is not moved."""
    return latest_by(pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])


def pending_outcomes(frontier: DataFrame, pages: DataFrame, responses: DataFrame,
                     now: datetime.datetime | None = None) -> DataFrame:
    """Every pending URL's extraction outcome.

    Columns: url, domain, retry_count, discovered_at, page_id, reject_reason and the
    observation fields (accepted rows only). The newest snapshot per URL is picked on
    narrow columns (HTML is not read), and the picked set is checkpointed. The HTML and
    answer tables are then cut to the picked page ids by semi joins, whose form adaptive
    execution chooses by the size it measures; only the picked pages' answers are
    aggregated, so the work follows the pending set rather than the stored history.
    """
    state = frontier_state(frontier)
    pending = state.where(F.col("status") == "UNVISITED").select("url", "domain", "retry_count", "discovered_at")
    picked = pending.join(latest_snapshots(pages).select("url", "page_id"), "url", "left").checkpoint(eager=True)
    ids = picked.where(F.col("page_id").isNotNull()).select("page_id").distinct()
    html = pages.select("page_id", "html").join(ids, "page_id", "left_semi")
    bodies = chosen_bodies(responses.join(ids, "page_id", "left_semi"))
    with_bodies = picked.join(html, "page_id", "left").join(bodies, "page_id", "left")
    return judge_snapshots(with_bodies, now_literal(now))


def accepted_books(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_reason").isNull()).select("url", *OBSERVATION_FIELDS)


def rejected_urls(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_reason").isNotNull()).select("url", "page_id", "reject_reason")


def frontier_events(outcomes: DataFrame, now: datetime.datetime | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Two events per processed URL: IN_PROGRESS, then VISITED (same retries) or FAILED (retries + 1).

    ``step`` (0, then 1) orders the pair for writers that build ``seq`` from it.
    """
    failed = F.col("reject_reason").isNotNull()
    pair = F.array(
        F.struct(F.lit("IN_PROGRESS").alias("status"), F.col("retry_count").alias("retry_count"),
                 F.lit(0).alias("step")),
        F.struct(F.when(failed, F.lit("FAILED")).otherwise(F.lit("VISITED")).alias("status"),
                 F.when(failed, F.col("retry_count") + 1).otherwise(F.col("retry_count")).alias("retry_count"),
                 F.lit(1).alias("step")))
    ts = now_literal(now)
    keep = keep or []
    events = outcomes.select("url", "domain", *keep, F.inline(pair))
    return events.select("url", "domain", "status", ts.alias("discovered_at"), ts.alias("last_visited_at"),
                         F.col("retry_count").cast("bigint").alias("retry_count"), "step", *keep)


def newest_category_answers(responses: DataFrame) -> DataFrame:
    """Per book id the newest category answer (received_at, then response_id)."""
    answers = responses.where(F.col("task") == "category").select(
        F.col("subject").alias("book_id"), "response_id", "received_at", "body", "task")
    return latest_by(answers, ["book_id"], ["received_at", "response_id"])


def uncategorized_answers(books: DataFrame, categories: DataFrame, responses: DataFrame,
                          now: datetime.datetime | None = None, newest: DataFrame | None = None) -> DataFrame:
    """Uncategorized books with an overview whose newest category answer is usable."""
    newest = newest if newest is not None else newest_category_answers(responses)
    todo = uncategorized_books(books, categories).select("book_id")
    checked = validate_categories(todo.join(newest, "book_id").withColumnRenamed("book_id", "subject"), now)
    return checked.where("accepted").select("book_id", "udc_code", "udc_name", "categorized_at", "known_code")


# ---- jobs (pure reads; the writing jobs are in shelfscan.plans) ----------------------------

def _responses(spark, root):
    return read_table(spark, root, "ai_responses")


def validate_books_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_books(_responses(spark, root))


def merge_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_metrics(_responses(spark, root))


def metric_discrepancies_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_discrepancies(_responses(spark, root))


def normalize_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_ratings(_responses(spark, root))


def validate_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_categories(_responses(spark, root))


def _outcomes(spark, root):
    return pending_outcomes(read_table(spark, root, "crawl_frontier"), read_table(spark, root, "product_pages"),
                            _responses(spark, root))


def frontier_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """The events that an extraction run after every stored one would write."""
    return frontier_events(_outcomes(spark, root), time_after(read_table(spark, root, "crawl_frontier"))).drop("step")


def rejected_extractions_job(spark: SparkSession, root: str) -> DataFrame:
    return rejected_urls(_outcomes(spark, root))


# ---- the same results written in SQL (DuckDB dialect), used by the tests ----------------
# Answer bodies are first replaced by '{}' when they are not a JSON object, so the typed
# reads below always see a valid object; the object test is kept in its own column.

def _typed_sql(j: str, name: str, rule: str) -> tuple[str, str]:
    """(value, ok) SQL expressions of one field read from JSON column ``j``."""
    t = f"json_type({j}, '$.{name}')"
    s = f"({j} ->> '$.{name}')"
    d = f"TRY_CAST({j} ->> '$.{name}' AS DOUBLE)"
    missing = f"({t} IS NULL OR {t} = 'NULL')"
    if rule == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END", f"({missing} OR {t} = 'VARCHAR')"
    if rule == "number":
        good = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        return f"CASE WHEN {good} THEN {d} END", f"({missing} OR {good})"
    if rule in ("integer", "integral"):
        integral = f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND {d} = floor({d})))"
        value = f"CASE WHEN {integral} THEN TRY_CAST({d} AS BIGINT) END"
        if rule == "integral":
            return value, f"({missing} OR {integral})"
        digits = f"({t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') AND TRY_CAST({s} AS BIGINT) IS NOT NULL)"
        return (f"CASE WHEN {integral} THEN TRY_CAST({d} AS BIGINT) WHEN {digits} THEN TRY_CAST({s} AS BIGINT) END",
                f"({missing} OR {integral} OR {digits})")
    if rule == "boolean":
        value = (f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({s} AS BOOLEAN) "
                 f"WHEN {t} = 'VARCHAR' AND {s} = 'true' THEN true WHEN {t} = 'VARCHAR' AND {s} = 'false' THEN false END")
        return value, f"({missing} OR ({value}) IS NOT NULL)"
    if rule == "strings":
        elems = f"(CASE WHEN {t} = 'ARRAY' THEN CAST({j} -> '$.{name}' AS JSON[]) END)"
        good = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform({elems}, "
                f"lambda e: json_type(e) = 'VARCHAR')), true))")
        return (f"CASE WHEN {good} THEN list_transform({elems}, lambda e: e ->> '$') END",
                f"({missing} OR {good})")
    raise ValueError(rule)


_CORE_RULES = {**{n: "string" for n in STRING_FIELDS}, **{n: "integer" for n in INTEGER_FIELDS},
               "rating_score": "number", "keywords": "strings", "is_bestseller": "boolean"}
_METRIC_RULES = {"rating_score": "number", "review_count": "integral", "is_bestseller": "boolean"}


def _obj_sql(body: str) -> str:
    return f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END, false)"


def _json_sql(body: str) -> str:
    return f"CASE WHEN {_obj_sql(body)} THEN CAST({body} AS JSON) ELSE CAST('{{}}' AS JSON) END"


def _rating_sql(r: str) -> str:
    scaled = (f"CASE WHEN {r} > 10 THEN CAST({r} AS DECIMAL(18, 6)) * 0.05 "
              f"WHEN {r} > 5 THEN CAST({r} AS DECIMAL(18, 6)) * 0.5 ELSE CAST({r} AS DECIMAL(18, 6)) END")
    return f"CAST(round({scaled}, 1) AS DOUBLE)"


def _core_columns(j: str, prefix: str = "c_") -> str:
    parts = []
    for name, rule in _CORE_RULES.items():
        value, ok = _typed_sql(j, name, rule)
        parts.append(f"{value} AS {prefix}{name}, {ok} AS {prefix}ok_{name}")
    return ",\n    ".join(parts)


def _metric_columns(j: str, prefix: str) -> str:
    return ",\n    ".join(f"{_typed_sql(j, n, r)[0]} AS {prefix}{n}" for n, r in _METRIC_RULES.items())


def _all_ok(prefix: str = "c_") -> str:
    return " AND ".join(f"{prefix}ok_{n}" for n in _CORE_RULES)


NOW_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

VALIDATE_BOOKS_SQL = f"""
WITH core AS (
  SELECT response_id, page_id, {_obj_sql('body')} AS is_obj, {_json_sql('body')} AS j
  FROM ai_responses WHERE task = 'core'),
typed AS (SELECT *, {_core_columns('j')} FROM core),
judged AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json' WHEN NOT ({_all_ok()}) THEN 'bad_type'
                 WHEN c_title IS NULL THEN 'no_title' END AS reject_reason FROM typed)
SELECT response_id, page_id,
       {", ".join(f"CASE WHEN reject_reason IS NULL THEN c_{n} END AS {n}" for n in OBSERVATION_FIELDS[:10])},
       CASE WHEN reject_reason IS NULL THEN {NOW_SQL} END AS extracted_at,
       CASE WHEN reject_reason IS NULL THEN {_rating_sql('c_rating_score')} END AS rating_score,
       CASE WHEN reject_reason IS NULL THEN c_review_count END AS review_count,
       CASE WHEN reject_reason IS NULL THEN c_is_bestseller END AS is_bestseller,
       reject_reason
FROM judged"""

CHOSEN_BODIES_CTE = """chosen AS (
  SELECT page_id,
         arg_max(body, (received_at, response_id)) FILTER (WHERE task = 'core') AS core_body,
         arg_max(body, (received_at, response_id)) FILTER (WHERE task = 'metrics') AS metrics_body
  FROM ai_responses WHERE task IN ('core', 'metrics') AND page_id IS NOT NULL GROUP BY page_id)"""

_PAIRS_CTE = CHOSEN_BODIES_CTE + f""",
pairs AS (
  SELECT page_id, {_metric_columns('cj', 'c_')}, {_metric_columns('mj', 'm_')}
  FROM (SELECT page_id, {_json_sql('core_body')} AS cj, {_json_sql('metrics_body')} AS mj
        FROM chosen WHERE {_obj_sql('core_body')}))"""

MERGE_METRICS_SQL = "WITH " + _PAIRS_CTE + """
SELECT page_id, coalesce(c_rating_score, m_rating_score) AS rating_score,
       coalesce(c_review_count, m_review_count) AS review_count,
       coalesce(c_is_bestseller, m_is_bestseller, false) AS is_bestseller
FROM pairs"""

METRIC_DISCREPANCIES_SQL = "WITH " + _PAIRS_CTE + """,
entries AS (
  SELECT page_id, 'rating_score' AS field, c_rating_score AS core_value, m_rating_score AS sidecar_value FROM pairs
  UNION ALL SELECT page_id, 'review_count', CAST(c_review_count AS DOUBLE), CAST(m_review_count AS DOUBLE) FROM pairs
  UNION ALL SELECT page_id, 'is_bestseller', CAST(CAST(c_is_bestseller AS INTEGER) AS DOUBLE),
                   CAST(CAST(m_is_bestseller AS INTEGER) AS DOUBLE) FROM pairs)
SELECT * FROM entries WHERE core_value IS NOT NULL AND sidecar_value IS NOT NULL AND core_value <> sidecar_value"""

NORMALIZE_RATINGS_SQL = f"""
WITH rated AS (
  SELECT response_id, {_typed_sql('j', 'rating_score', 'number')[0]} AS raw_rating
  FROM (SELECT response_id, {_json_sql('body')} AS j FROM ai_responses
        WHERE task IN ('core', 'metrics') AND {_obj_sql('body')}))
SELECT response_id, raw_rating, {_rating_sql('raw_rating')} AS rating FROM rated WHERE raw_rating IS NOT NULL"""

_CODES_SQL = ", ".join(f"'{c}'" for c in KNOWN_CODES)
_CATEGORY_CHECK = f"""
  SELECT response_id, subject AS book_id, code, name,
         coalesce(is_obj AND code_type = 'VARCHAR' AND code <> '' AND (name_type IS NULL OR name_type IN ('VARCHAR', 'NULL')),
                  false) AS accepted
  FROM (SELECT response_id, subject, {_obj_sql('body')} AS is_obj,
               json_type({_json_sql('body')}, '$.udc_code') AS code_type,
               json_type({_json_sql('body')}, '$.udc_name') AS name_type,
               {_json_sql('body')} ->> '$.udc_code' AS code,
               CASE WHEN json_type({_json_sql('body')}, '$.udc_name') = 'VARCHAR'
                    THEN {_json_sql('body')} ->> '$.udc_name' END AS name
        FROM {{source}})"""

VALIDATE_CATEGORIES_SQL = f"""
WITH checked AS ({_CATEGORY_CHECK.replace("{source}", "ai_responses WHERE task = 'category'")})
SELECT response_id, book_id, CASE WHEN accepted THEN code END AS udc_code, CASE WHEN accepted THEN name END AS udc_name,
       {NOW_SQL} AS categorized_at, CASE WHEN accepted THEN code IN ({_CODES_SQL}) END AS known_code, accepted
FROM checked"""

_VISIBLE = r"""regexp_replace(regexp_replace(html,
    '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->', ' ', 'g'), '(?s)<[^>]*>', ' ', 'g')"""
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
_TITLE = r"""CASE WHEN regexp_matches(html, '(?is)<title\b[^>]*>.*?</title\s*>')
  THEN regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1) END"""

def _judged_ctes(carry: str) -> str:
    """The typed and judged CTEs over a ``joined`` CTE of snapshots and answer bodies."""
    return f"""typed AS (
  SELECT {carry}, page_id, html, {_obj_sql('core_body')} AS c_obj, {_obj_sql('metrics_body')} AS m_obj,
    {_core_columns(_json_sql('core_body'))},
    {_metric_columns(_json_sql('metrics_body'), 'm_')}
  FROM joined),
outcomes AS (
  SELECT *, CASE WHEN page_id IS NULL THEN 'no_page'
    WHEN coalesce(contains(t, 'Just a moment') OR contains(t, 'Access Denied') OR contains(t, 'Cloudflare'), false)
      THEN 'blocked'
    WHEN html IS NULL OR regexp_replace({_VISIBLE}, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'empty_text'
    WHEN NOT (c_obj AND m_obj) THEN 'bad_json'
    WHEN NOT ({_all_ok()}) THEN 'bad_type'
    WHEN c_title IS NULL THEN 'no_title' END AS reject_reason
  FROM (SELECT *, {_TITLE} AS t FROM typed))"""


_OUTCOMES_CTE = """frontier_state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY discovered_at DESC, seq DESC) AS rn
                 FROM crawl_frontier) WHERE rn = 1),
pending AS (SELECT url, domain, retry_count, discovered_at FROM frontier_state WHERE status = 'UNVISITED'),
snap AS (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM product_pages GROUP BY url),
""" + CHOSEN_BODIES_CTE + """,
joined AS (
  SELECT p.url, p.domain, p.retry_count, s.page_id, pg.html,
         coalesce(ch.core_body, '{}') AS core_body, coalesce(ch.metrics_body, '{}') AS metrics_body
  FROM pending p LEFT JOIN snap s ON s.url = p.url LEFT JOIN product_pages pg ON pg.page_id = s.page_id
  LEFT JOIN chosen ch ON ch.page_id = s.page_id),
""" + _judged_ctes("url, domain, retry_count")

_OBSERVATION_SELECT = f"""{", ".join(f"c_{n} AS {n}" for n in OBSERVATION_FIELDS[:10])}, {{extracted_at}} AS extracted_at,
       {_rating_sql('coalesce(c_rating_score, m_rating_score)')} AS rating_score,
       coalesce(c_review_count, m_review_count) AS review_count,
       coalesce(c_is_bestseller, m_is_bestseller, false) AS is_bestseller"""

# Every stored snapshot judged on its own, stamped with its fetch time.
STREAM_EXTRACT_SQL = "WITH " + CHOSEN_BODIES_CTE + """,
joined AS (
  SELECT pg.url, pg.fetched_at, pg.page_id, pg.html,
         coalesce(ch.core_body, '{}') AS core_body, coalesce(ch.metrics_body, '{}') AS metrics_body
  FROM product_pages pg LEFT JOIN chosen ch ON ch.page_id = pg.page_id),
""" + _judged_ctes("url, fetched_at") + """
SELECT page_id, url, """ + _OBSERVATION_SELECT.replace("{extracted_at}", "fetched_at") + """
FROM outcomes WHERE reject_reason IS NULL"""

EXTRACT_BOOKS_SQL = ("WITH " + _OUTCOMES_CTE + "\nSELECT url, " + _OBSERVATION_SELECT.replace("{extracted_at}", NOW_SQL)
                     + "\nFROM outcomes WHERE reject_reason IS NULL")

REJECTED_EXTRACTIONS_SQL = ("WITH " + _OUTCOMES_CTE
                            + "\nSELECT url, page_id, reject_reason FROM outcomes WHERE reject_reason IS NOT NULL")

FRONTIER_OUTCOMES_SQL = "WITH " + _OUTCOMES_CTE + """,
run AS (SELECT greatest(max(discovered_at), max(last_visited_at)) + INTERVAL 1 SECOND AS now FROM crawl_frontier)
SELECT url, domain, 'IN_PROGRESS' AS status, now AS discovered_at, now AS last_visited_at, retry_count
FROM outcomes, run
UNION ALL
SELECT url, domain, CASE WHEN reject_reason IS NULL THEN 'VISITED' ELSE 'FAILED' END, now, now,
       CASE WHEN reject_reason IS NULL THEN retry_count ELSE retry_count + 1 END
FROM outcomes, run"""

CATEGORIZE_BOOKS_SQL = "WITH " + CLEAN_BOOKS_CTE + f""",
todo AS (
  SELECT md5(title) AS book_id FROM clean_books b WHERE overview IS NOT NULL AND overview <> ''
    AND NOT EXISTS (SELECT 1 FROM book_categories c WHERE c.book_id = md5(b.title))),
newest AS (
  SELECT subject, arg_max(body, (received_at, response_id)) AS body, max(response_id) AS response_id
  FROM ai_responses WHERE task = 'category' AND subject IN (SELECT book_id FROM todo) GROUP BY subject),
checked AS ({_CATEGORY_CHECK.replace("{source}", "newest")})
SELECT book_id, code AS udc_code, name AS udc_name, {NOW_SQL} AS categorized_at, code IN ({_CODES_SQL}) AS known_code
FROM checked WHERE accepted"""


def extracted_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted observations of every pending URL, without writing anything."""
    return accepted_books(_outcomes(spark, root))


def categorized_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable classifications of uncategorized books, without writing anything."""
    return uncategorized_answers(load_clean_books(spark, root), read_table(spark, root, "book_categories"),
                                 _responses(spark, root))
