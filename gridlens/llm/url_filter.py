"""URL filter: host and path rules first, then a weighted vocabulary found with Aho-Corasick.

One strict term, or several distinct soft terms, reject a URL. A term counts only where no letter or
digit touches it, so `sex` is not found in `essex`. URLs that are null or name no host pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import ascii_lower

#: Rules as (host and path prefix, verdict); the longest that fits decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Terms that reject a URL alone.
STRICT_TERMS = ("porn", "porno", "xxx", "sex", "hentai", "nude", "nudes", "escort", "escorts", "camgirls", "casino",
                "warez", "malware", "phishing")
#: Terms that reject a URL when enough different ones occur.
SOFT_TERMS = ("adult", "ads", "ad", "track", "tracker", "tracking", "click", "bet", "betting", "poker", "slots",
              "dating", "hot", "free", "crack", "keygen", "torrent", "loan", "loans", "pills", "viagra", "banner",
              "popup", "spam", "affiliate")


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def hits(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """The numbers of distinct strict and soft terms in `url`."""
    seen = set()
    for end, (term, is_strict) in terms.iter(url):
        before, after = url[max(0, end - len(term)):end - len(term) + 1], url[end + 1:end + 2]
        if not before.isalnum() and not after.isalnum():
            seen.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in seen)
    return n_strict, len(seen) - n_strict


def term_hits(url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> Column:
    """A struct of the numbers of distinct strict and soft terms in each URL, any case, percent codes decoded."""
    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = automaton(strict, soft)
        for urls in batches:
            yield pd.DataFrame([hits(unquote(u).lower(), terms) if u else (0, 0) for u in urls], columns=["strict", "soft"])

    return count(url)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path begins this path."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        inside = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fits.append(F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
               soft_limit: int = 2) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to every row; columns of these names are replaced.

    The host is what follows the first `://`, with A-Z lower-cased; the path ends before `?` or `#`.
    """
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    terms = F.col("_terms")
    by_terms = F.when((terms["strict"] >= 1) | (terms["soft"] >= soft_limit), "block").otherwise("allow")
    return (pages.withColumn("_terms", term_hits(F.col(url)))
            .withColumns({"host": ascii_lower(F.regexp_extract(address, parts, 1)),
                          "path": F.regexp_extract(address, parts, 2)})
            .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), by_terms)})
            .drop("_terms", "_rule"))
