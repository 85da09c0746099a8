"""Explicit schemas of the stored tables. Scans never infer a schema."""

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


BOOK_OBSERVATIONS = _struct(
    ("title", S, True), ("author", S, True), ("publisher", S, True), ("publish_date", S, True),
    ("cover_type", S, True), ("page_count", L, True), ("standard_price_vnd", L, True),
    ("current_price_vnd", L, True), ("overview", S, True), ("keywords", T.ArrayType(S), True),
    ("extracted_at", TS, True), ("rating_score", D, True), ("review_count", L, True),
    ("is_bestseller", B, True), ("seq", L, True),
)

CRAWL_FRONTIER = _struct(
    ("url", S, True), ("domain", S, True), ("status", S, True), ("discovered_at", TS, True),
    ("last_visited_at", TS, True), ("retry_count", L, True), ("seq", L, True),
)

PRODUCT_PAGES = _struct(("page_id", L, True), ("url", S, True), ("fetched_at", TS, True), ("html", S, True))

LISTING_PAGES = _struct(("page_id", L, True), ("url", S, True), ("fetched_at", TS, True), ("html", S, True))

AI_RESPONSES = _struct(
    ("response_id", L, True), ("task", S, True), ("subject", S, True), ("page_id", L, True),
    ("received_at", TS, True), ("body", S, True),
)

BOOK_CATEGORIES = _struct(("book_id", S, True), ("udc_code", S, True), ("udc_name", S, True), ("categorized_at", TS, True))

PURCHASE_LEDGER = _struct(("title", S, True), ("action", S, True), ("action_at", TS, True), ("seq", L, True))

OWNED_BOOKS = _struct(("title", S, True), ("owned_copies", L, True))

MARKET_INSIGHTS = _struct(
    ("trending_categories", S, True), ("business_recommendation", S, True),
    ("analyzed_at", TS, True), ("insight_id", S, True),
)

SITE_CONFIGS = _struct(("site", S, True), ("config", S, True))

# The JSON layout of one site's entry in the crawler's site file.
SITE_CONFIG_JSON = T.StructType([
    T.StructField("domain", S),
    T.StructField("seed_urls", T.ArrayType(S)),
    T.StructField("selectors", T.StructType([T.StructField("book_link", S), T.StructField("next_page_button", S)])),
])

TABLES = {
    "book_observations": BOOK_OBSERVATIONS,
    "crawl_frontier": CRAWL_FRONTIER,
    "product_pages": PRODUCT_PAGES,
    "listing_pages": LISTING_PAGES,
    "ai_responses": AI_RESPONSES,
    "book_categories": BOOK_CATEGORIES,
    "purchase_ledger": PURCHASE_LEDGER,
    "owned_books": OWNED_BOOKS,
    "market_insights": MARKET_INSIGHTS,
    "site_configs": SITE_CONFIGS,
}
