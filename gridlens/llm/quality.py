"""Quality rules: text measures in one projection, judged against a threshold table.

Every measure and every rule is a Spark expression, so the filter is a single pass over the table
without a shuffle. Null or empty text has no words and fails the length rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import let, words

#: Frequent function words of English, French, German and Spanish, as they stand inside a sentence.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "with", "by", "are", "as", "for", "be", "this", "was", "it", "on",
    "or", "at", "from", "an", "not",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "pour", "dans", "par", "en", "est", "au",
    "der", "die", "das", "und", "von", "zu", "mit", "ist", "ein", "den", "dem", "nicht", "auf", "im", "sich",
    "el", "los", "las", "del", "y", "con", "por", "una", "se", "su",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when `low <= measure / per <= high`; a bound of None is open."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: What every document must meet: enough words, and at most half of them in repeated three-word windows.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("n_repeat_words", per="n_words", high=0.5),
)
#: What tells prose from menus, symbol noise, shouting and boilerplate.
PROSE_RULES = (
    Rule("word_chars", per="n_words", low=2, high=14),
    Rule("n_symbols", per="n_words", high=0.2),
    Rule("n_stop_words", per="n_words", low=0.04),
    Rule("n_dup_lines", per="n_lines", high=0.5),
)


def repeated_window_words(w: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the array `w`.

    Windows are sorted by their 64-bit hash, so equal ones are neighbours; the positions of those
    are then sorted and each adds the words up to the next one, three at most.
    """
    hashed = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def positions(s: Column) -> Column:
        again = F.filter(s, lambda e, j: F.coalesce(F.get(s, j - 1)["h"] == e["h"], F.lit(False))
                         | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False)))
        return F.sort_array(F.transform(again, lambda e: e["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(let(F.sort_array(hashed), positions), covered)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules are written in."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(words(text), lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(w, lambda y: y.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_window_words(w).alias("n_repeat_words"))))


def passes(rules: tuple[Rule, ...], of: str = "measures") -> Column:
    """The threshold table as one boolean expression; bounds are compared without dividing."""
    ok = F.lit(True)
    for rule in rules:
        value, per = F.col(f"{of}.{rule.measure}"), F.col(f"{of}.{rule.per}") if rule.per else F.lit(1)
        if rule.low is not None:
            ok = ok & (value >= per * F.lit(rule.low))
        if rule.high is not None:
            ok = ok & (value <= per * F.lit(rule.high))
    return ok


def judge_quality(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                  prose: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Adds `measures`, `base_failed` and `kept` to every row; no row is dropped.

    Columns of `docs` with these names are replaced.
    """
    return (docs.withColumn("measures", measures(F.col(text)))
            .withColumn("base_failed", ~passes(base))
            .withColumn("kept", ~F.col("base_failed") & passes(prose)))
