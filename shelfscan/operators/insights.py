"""Market reports: validate report answers into insight rows, pick the newest, split the advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions import json_fields as J
from shelfscan.functions.text import strip_ws
from shelfscan.sources.tables import read_table


def latest_insight(insights: DataFrame) -> DataFrame:
    """The newest report (greatest analyzed_at, then insight_id); no row for an empty table."""
    return (insights.orderBy(F.desc("analyzed_at"), F.desc("insight_id")).limit(1)
            .select("analyzed_at", "trending_categories", "business_recommendation", "insight_id"))


def utc_display(ts) -> F.Column:
    """``March 05, 2025 - 14:07 UTC`` whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "MMMM dd, yyyy - HH:mm 'UTC'")


def split_insights(insights: DataFrame) -> DataFrame:
    """Split each recommendation at the first ``REASON:`` into action (``BUY:`` removed) and reason."""
    rec = F.col("business_recommendation")
    pos = F.locate("REASON:", rec)
    before = F.when(pos > 0, rec.substr(F.lit(1), pos - 1)).otherwise(rec)
    after = F.when(pos > 0, rec.substr(pos + 7, F.length(rec)))
    return insights.select(
        "insight_id", utc_display(F.col("analyzed_at")).alias("report_date"),
        strip_ws(F.replace(before, F.lit("BUY:"), F.lit(""))).alias("action"),
        strip_ws(after).alias("reason"))


def name_uuid(text) -> F.Column:
    """A name-based UUID (version 3 layout) of a text: the same text always gives the same id."""
    h = F.md5(text)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"), F.substring(h, 14, 3),
                    F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12))


def build_insights(responses: DataFrame) -> DataFrame:
    """Report answers with trends, a non-empty target list and reasoning, as insight rows.

    The insight id is a UUID named by the answer's id and time, unique per answer and
    stable across reruns, so appending the same answers twice can be detected.
    """
    reports = responses.where(F.col("task") == "report").select(
        "response_id", "received_at", J.parse_body("body").alias("v"))
    trends = J.field(F.col("v"), "micro_trends")
    targets = J.field(F.col("v"), "top_acquisition_targets")
    reason = J.field(F.col("v"), "strategic_reasoning")
    target_list = J.string_list_field(targets).value
    valid = (J.is_object(F.col("v")) & (J.kind(trends) == "STRING") & (J.kind(reason) == "STRING")
             & F.coalesce(F.size(target_list) > 0, F.lit(False)))
    good = reports.where(F.coalesce(valid, F.lit(False)))
    return good.select(
        "response_id",
        F.try_variant_get(trends, "$", "string").alias("trending_categories"),
        F.concat(F.lit("BUY: "), F.array_join(target_list, ", "), F.lit(". REASON: "),
                 F.try_variant_get(reason, "$", "string")).alias("business_recommendation"),
        F.col("received_at").alias("analyzed_at"),
        name_uuid(F.concat_ws("|", F.lit("report"), F.col("response_id").cast("string"),
                              F.unix_micros("received_at").cast("string"))).alias("insight_id"))


def latest_insight_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_insight(read_table(spark, root, "market_insights"))


def split_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return split_insights(read_table(spark, root, "market_insights"))


def build_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return build_insights(read_table(spark, root, "ai_responses"))


WS_CLASS_DUCKDB = r"[\t\n\x0B\f\r\x{85}\pZ]"

LATEST_INSIGHT_SQL = """
SELECT analyzed_at, trending_categories, business_recommendation, insight_id
FROM market_insights ORDER BY analyzed_at DESC, insight_id DESC LIMIT 1"""

SPLIT_INSIGHTS_SQL = f"""
SELECT insight_id,
       strftime(analyzed_at AT TIME ZONE 'UTC', '%B %d, %Y - %H:%M UTC') AS report_date,
       regexp_replace(replace(CASE WHEN p > 0 THEN substr(rec, 1, p - 1) ELSE rec END, 'BUY:', ''),
                      '^{WS_CLASS_DUCKDB}+|{WS_CLASS_DUCKDB}+$', '', 'g') AS action,
       CASE WHEN p > 0 THEN regexp_replace(substr(rec, p + 7), '^{WS_CLASS_DUCKDB}+|{WS_CLASS_DUCKDB}+$', '', 'g')
       END AS reason
FROM (SELECT *, business_recommendation AS rec, strpos(business_recommendation, 'REASON:') AS p FROM market_insights)"""

# Report answers checked in DuckDB; the generated insight id is left out.
BUILD_INSIGHTS_SQL = """
WITH reports AS (
  SELECT response_id, received_at,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
              THEN CAST(body AS JSON) ELSE CAST('{}' AS JSON) END AS j
  FROM ai_responses WHERE task = 'report'),
typed AS (
  SELECT response_id, received_at, is_obj,
         json_type(j, '$.micro_trends') AS t_trends, j ->> '$.micro_trends' AS trends,
         json_type(j, '$.strategic_reasoning') AS t_reason, j ->> '$.strategic_reasoning' AS reason,
         json_type(j, '$.top_acquisition_targets') AS t_targets,
         CASE WHEN json_type(j, '$.top_acquisition_targets') = 'ARRAY'
              THEN CAST(j -> '$.top_acquisition_targets' AS JSON[]) END AS targets
  FROM reports)
SELECT response_id, trends AS trending_categories,
       'BUY: ' || array_to_string(list_transform(targets, lambda e: e ->> '$'), ', ') || '. REASON: ' || reason
         AS business_recommendation,
       received_at AS analyzed_at
FROM typed
WHERE is_obj AND t_trends = 'VARCHAR' AND t_reason = 'VARCHAR' AND t_targets = 'ARRAY' AND len(targets) > 0
  AND list_bool_and(list_transform(targets, lambda e: json_type(e) = 'VARCHAR'))"""
