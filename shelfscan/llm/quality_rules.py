"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

A text is measured in words, symbols, stop words, capitals and lines. Each rule bounds one measure, or
its share of another, and a text that breaks none is kept. No row moves and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.llm.common import read


class Rule(NamedTuple):
    """Bounds of a measure: in percent of ``whole`` if that is named, else as a number."""

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None


#: Rules that any prose passes, whatever its language.
BASE_RULES = (
    Rule("too few words", "n_words", least=20),
    Rule("repeated words", "n_repeat_words", "n_words", most=30),
)
STYLE_RULES = (
    Rule("odd word length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("capitals", "n_capitals", "word_chars", most=50),
    Rule("no stop words", "n_stop_words", "n_words", least=2),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=50),
    Rule("list items", "n_bullet_lines", "n_lines", most=90),
    Rule("cut-off lines", "n_cut_lines", "n_lines", most=50),
)

#: The ten commonest function words of each language. Texts of other languages count as full of them.
STOP_WORDS = {
    "de": "das den der die in ist mit und von zu",
    "en": "a and for in is it of that the to",
    "es": "a de del el en la los que se y",
    "fr": "de des en et la le les que un une",
}

MEASURES = ("words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "n_capitals",
            "words.n_stop_words", "lines.n_lines", "lines.n_bullet_lines", "lines.n_cut_lines")
#: Words in a run that may repeat; a power of two.
WINDOW = 8
_BLANK = r"\x20\x09-\x0D"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """Positions that lie in a window whose hash occurs more than once in ``hashes``."""
    def among(order: Column) -> Column:
        same = lambda x, k: F.coalesce(x["hash"] == F.get(order, k)["hash"], F.lit(False))
        shared = F.filter(order, lambda x, k: same(x, k - 1) | same(x, k + 1))
        starts = F.sort_array(F.transform(shared, lambda x: x["start"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        grow = lambda done, start: F.struct((start + WINDOW).alias("end"), (done["total"] + start + WINDOW - F.greatest(done["end"], start)).alias("total"))
        return F.aggregate(starts, none, grow, lambda done: done["total"])

    order = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("start"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(order, among))


def _repeat_words(words: Column) -> Column:
    """Words in runs of WINDOW words that occur twice or more in ``words``, the first occurrence included."""
    def doubled(hashes: Column, width: int) -> Column:
        if width == WINDOW:
            return _covered(F.slice(hashes, 1, F.size(hashes) - WINDOW + 1))
        wider = F.transform(hashes, lambda x, k: F.xxhash64(x, F.get(hashes, k + width)))
        return _let(wider, lambda found: doubled(found, 2 * width))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashes, lambda found: doubled(found, 1)))


def _word_measures(lang: Column):
    def of(words: Column) -> Column:
        stop = F.size(words)
        for name, listed in STOP_WORDS.items():
            stop = F.when(lang == name, F.size(F.filter(words, lambda word: word.isin(listed.split())))).otherwise(stop)
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        _repeat_words(words).alias("n_repeat_words"), stop.alias("n_stop_words"))
    return of


def _line_measures(lines: Column) -> Column:
    cut = F.filter(lines, lambda line: line.endswith("...") | line.endswith("\u2026"))
    return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
                    F.size(F.filter(lines, lambda line: line.rlike(r"^[ \t]*[-*\u2022][ \t]"))).alias("n_bullet_lines"), F.size(cut).alias("n_cut_lines"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id of each row of ``docs`` and the measures of its text that rules may name.

    Words are runs other than white space, and only lines with a word count.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{_BLANK}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANK}]"))
    found = docs.select("doc_id", _let(words, _word_measures(F.col("lang"))).alias("words"), _let(lines, _line_measures).alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
                        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"))
    return found.select("doc_id", *[F.col(name).cast("long").alias(name.split(".")[-1]) for name in MEASURES])


def broken(rule: Rule) -> Column:
    """Whether a row with the measures as columns breaks ``rule``, in whole numbers."""
    part, whole = (F.col(rule.part) * 100, F.col(rule.whole)) if rule.whole else (F.col(rule.part), F.lit(1))
    tests = [part < whole * rule.least] if rule.least is not None else []
    tests += [part > whole * rule.most] if rule.most is not None else []
    return tests[0] | tests[1] if len(tests) == 2 else tests[0] if tests else F.lit(False)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """doc_id, the measures and ``broken_rules``, the names of the rules that each row of ``docs`` breaks.

    ``docs`` needs doc_id, text and lang; other columns are ignored. A null or empty text has no words and breaks
    the rules that ask for some. Without a known lang the rule on stop words passes. Repeated rows are judged each.
    """
    names = F.array(*[F.when(broken(rule), F.lit(rule.name)) for rule in rules]) if rules else F.expr("cast(array() as array<string>)")
    return measured(docs).withColumn("broken_rules", F.array_compact(names))


def apply_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The measures and verdict of all stored documents."""
    base = F.array(*[F.lit(rule.name) for rule in BASE_RULES])
    return apply_rules(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken_rules", base).alias("base_failed"), (F.size("broken_rules") == 0).alias("kept"), "broken_rules")
