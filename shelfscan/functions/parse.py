"""Parsing rules for ratings, counts, prices, badges and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscan.functions.text import WS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_rating(value: Column | str) -> Column:
    """Bring a 5-, 10- or 100-point rating to five points, rounded half up to one decimal.

    Above 10 divides by 20, above 5 by 2.
    """
    v = _col(value).cast("double")
    return F.round(F.when(v > 10, v / 20).when(v > 5, v / 2).otherwise(v), 1)


# A review count as written: digits with optional . or , and an optional k/tr/m suffix,
# inside "(N đánh giá)" or "(N reviews)".
COUNT_PATTERN = r"\(([0-9][0-9.,]*(?i:k|tr|m)?) (?:đánh giá|reviews)\)"


def parse_count(text: Column | str) -> Column:
    """Whole number of a count such as ``5,5tr``, ``1,2k``, ``2m`` or ``1.234``.

    With a suffix, ``.`` or ``,`` is the decimal mark and the value is scaled by
    1,000 (k) or 1,000,000 (tr, m) and rounded; without one, they group digits.
    """
    t = F.lower(_col(text))
    suffix = F.regexp_extract(t, r"(k|tr|m)$", 1)
    digits = F.regexp_extract(t, r"^([0-9.,]*)", 1)
    scale = F.when(suffix == "k", F.lit(1000)).when(suffix.isin("tr", "m"), F.lit(1000000))
    decimal_value = F.replace(digits, F.lit(","), F.lit(".")).try_cast("decimal(38,6)")
    grouped = F.regexp_replace(digits, r"[.,]", "").try_cast("decimal(38,0)")
    value = F.when(scale.isNotNull(), F.round(decimal_value * scale, 0)).otherwise(grouped)
    return value.try_cast("bigint")


# A price: digits with optional "." thousands groups, optional white space, then ₫, or đ
# not followed by a letter (so "120 đánh giá" is a review count, not a price).
PRICE_PATTERN = rf"([0-9]+(?:\.[0-9]{{3}})*){WS}*(?:₫|đ(?!\p{{L}}))"


def price_values(text: Column | str) -> Column:
    """Every price in a text, in whole VND, in order of appearance."""
    found = F.regexp_extract_all(_col(text), F.lit(PRICE_PATTERN), 1)
    return F.transform(found, lambda p: F.replace(p, F.lit("."), F.lit("")).try_cast("bigint"))


# Bestseller badges, matched as whole words in any case. Each accented letter also
# matches its decomposed form (base letter + combining mark), so the test holds
# whether or not the text is NFC-normalized.
BADGE_PATTERN = (
    r"(?iu)(?<![\p{L}\p{N}\p{M}_])"
    r"(?:best seller|top 10|b(?:á|a\x{0301})n ch(?:ạ|a\x{0323})y)"
    r"(?![\p{L}\p{N}\p{M}_])"
)


def has_bestseller_badge(text: Column | str) -> Column:
    """True for ``Best Seller``, ``Top 10`` or ``Bán chạy`` as whole words (not ``Top 100``)."""
    return F.coalesce(_col(text).rlike(BADGE_PATTERN), F.lit(False))


def normalize_url(href: Column | str, domain: Column | str) -> Column:
    """Absolute product URL: ``//`` gets ``https:``, ``/`` gets the site prefix, cut at the first ``?``."""
    h, d = _col(href), _col(domain)
    absolute = (F.when(h.startswith("//"), F.concat(F.lit("https:"), h))
                .when(h.startswith("/"), F.concat(F.lit("https://"), d, h))
                .otherwise(h))
    return F.substring_index(absolute, "?", 1)


def url_host(url: Column | str) -> Column:
    """The text between ``://`` and the next ``/``."""
    return F.regexp_extract(_col(url), r"://([^/]*)", 1)
