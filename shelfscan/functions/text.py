"""Text rules: white space, line compaction, sentences and visible page text."""

from __future__ import annotations

import unicodedata
from html.entities import name2codepoint

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage return,
# next line, and every space separator, line separator and paragraph separator.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs and no-break spaces)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC, which has no built-in function: letters and their accents as one character."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def compact_lines(c: Column | str) -> Column:
    """Strip every line, drop lines left empty and join the rest with newlines."""
    lines = F.split(_col(c), r"\r?\n")
    stripped = F.transform(lines, lambda line: strip_ws(line))
    return F.array_join(F.filter(stripped, lambda line: line != F.lit("")), "\n")


# Up to and including the third sentence end; a sentence ends at . ! or ? followed
# by white space or the end of the text.
_THREE_SENTENCES = rf"(?s)^((?:.*?[.!?](?:{WS}|$)){{2}}.*?[.!?])(?:{WS}|$)"


def short_overview(c: Column | str) -> Column:
    """At most the first three sentences of a text, trimmed."""
    text = _col(c)
    head = F.regexp_extract(text, _THREE_SENTENCES, 1)
    return strip_ws(F.when(head == F.lit(""), text).otherwise(head))


# Markup that never shows as text: scripts, styles, comments.
_HIDDEN = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
_TAG = r"(?s)<[^>]*>"


def strip_hidden(html: Column | str) -> Column:
    """HTML without scripts, styles and comments (removed first, as a script may hold a ``</p>``)."""
    return F.regexp_replace(_col(html), _HIDDEN, " ")


_ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,8});"


def _entity_text(entity: Column) -> Column:
    """The character that an entity stands for; an unknown entity stays as it is."""
    named = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (name, code)])
    name = F.regexp_extract(entity, "^&([^#].*);$", 1)
    decimal = F.regexp_extract(entity, "^&#([0-9]+);$", 1).try_cast("int")
    hexadecimal = F.conv(F.regexp_extract(entity, "^&#[xX](.+);$", 1), 16, 10).try_cast("int")
    code = F.coalesce(F.element_at(named, name), decimal, hexadecimal)
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(entity)


def decode_entities(c: Column) -> Column:
    """Replace named and numeric HTML entities by their characters, each once."""
    between, entities = F.split(c, _ENTITY, -1), F.regexp_extract_all(c, F.lit(_ENTITY), 0)
    whole = F.array_join(F.zip_with(between, entities, lambda text, entity: F.concat(text, F.coalesce(_entity_text(entity), F.lit("")))), "")
    return F.when(c.contains("&"), whole).otherwise(c)


def visible_text(html: Column | str) -> Column:
    """Text outside tags, scripts and styles; each tag becomes one space."""
    return decode_entities(F.regexp_replace(strip_hidden(html), _TAG, " "))


def page_title(html: Column | str) -> Column:
    """Text of the first ``<title>`` element, NULL when there is none."""
    h = _col(html)
    found = F.regexp_extract(h, r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1)
    has_title = h.rlike(r"(?is)<title\b[^>]*>.*?</title\s*>")
    return F.when(has_title, found)


# Substrings of a bot-challenge page title, matched case-sensitively.
CHALLENGE_MARKERS = ["Just a moment", "Access Denied", "Cloudflare"]


def is_challenge_title(title: Column) -> Column:
    """True when a page title shows a bot-challenge page; NULL title gives false."""
    hit = F.lit(False)
    for marker in CHALLENGE_MARKERS:
        hit = hit | F.coalesce(title.contains(marker), F.lit(False))
    return hit
