"""Document quality rules compiled from a threshold table into one projection.

Each rule bounds one measure of a document: mean word length, symbols per word,
share of stop words, share of capitals, share of repeated lines and others.
Everything is built-in column expressions; no user function runs.

Defined results: NULL and blank texts have no words, fail the base rules and
are not kept. Rows are judged one by one, so repeated rows and ids keep their
own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "con del el es esta los las no para por se su una y"
).split()


class Rule(NamedTuple):
    """A document is rejected when ``measure`` lies outside [low, high]."""

    measure: str
    low: float
    high: float


BASE_RULES = (
    Rule("n_words", 20, float("inf")),
    Rule("repeat_word_percent", 0, 30),
)

RULES = (
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", 0, 0.2),
    Rule("stop_word_share", 0.02, 1),
    Rule("capital_share", 0, 0.4),
    Rule("dup_line_share", 0, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column, n_words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Window hashes come from hashing neighbours together three times: pairs,
    then fours, then eights.
    """
    def widen(step: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = let(hashes, widen(step))
    hashes = F.slice(hashes, F.lit(1), F.greatest(n_words - 7, F.lit(0)))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        sizes = let(starts, lambda s: F.transform(
            s, lambda x, i: F.least(F.lit(8), F.coalesce(F.get(s, i + 1) - x, F.lit(8)))))
        return F.aggregate(sizes, F.lit(0), lambda a, x: a + x)

    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of every measure of a text, from one pass that splits it into words once."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    cased = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

    def measures(words: Column) -> Column:
        n_words = F.size(words)
        letters = F.array_join(words, "")
        return F.struct(
            n_words.cast("long").alias("n_words"),
            F.length(letters).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeat_words(words, n_words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(cased))).cast("long").alias("n_stop_words"),
            (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
        )

    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return let(words, measures)


def _ratios(m: Column) -> dict[str, Column]:
    share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))
    return {
        "n_words": m["n_words"],
        "repeat_word_percent": 100 * share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def judge(text: Column, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> Column:
    """A struct of the measures of ``text``, ``base_failed`` and ``kept``.

    Both rule tables compile into comparisons inside one expression.
    """
    def verdict(m: Column) -> Column:
        ratios = _ratios(m)
        broken = lambda table: F.array_contains(
            F.array(*[(ratios[r.measure] < r.low) | (ratios[r.measure] > r.high) for r in table]), True)
        return F.struct(m.alias("measures"), broken(base_rules).alias("base_failed"),
                        (~broken(base_rules) & ~broken(rules)).alias("kept"))

    return let(text_measures(text), verdict)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures and the verdict of every document; other columns are left out."""
    judged = docs.select(F.col(id_col), judge(F.col(text_col)).alias("judged"))
    return judged.select(id_col, "judged.measures.*", "judged.base_failed", "judged.kept")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    return docs.where(judge(F.col(text_col))["kept"])
