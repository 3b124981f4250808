"""Text rules: equipment codes, login numbers, keyword tags and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the separators 0x1c-0x1f.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_whitespace(col: Column) -> Column:
    """Remove white space (tabs and no-break spaces included) at both ends; inner space stays."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def extract_code(text: Column, pattern: str) -> Column:
    """Leftmost match of `pattern` anywhere in `text`, also inside longer tokens; null if none."""
    return F.regexp_substr(text, F.lit(pattern))


def has_prefix(login: Column, prefixes: Iterable[str]) -> Column:
    """True when the upper-cased, untrimmed login starts with one of `prefixes`; null for null."""
    upper = F.upper(login)
    cond = None
    for p in prefixes:
        c = upper.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def login_number(login: Column, prefixes: Iterable[str]) -> Column:
    """Employee number in a login: the first digit run of an employee login, as a long.

    Leading zeros drop ('C007' → 7). A login that is not an employee login, has no digits, or is
    null gives null.
    """
    digits = F.regexp_substr(login, F.lit("[0-9]+"))
    return F.when(has_prefix(login, prefixes), digits.try_cast("long"))


def classify_keywords(text: Column, rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Label of the first rule whose keyword occurs in `text` as a case-sensitive substring.

    Rules are tried in priority order, whatever their position in the text. Null text gives
    `default`, like text with no keyword.
    """
    rules = list(rules)
    out = F.lit(default)
    for keyword, label in reversed(rules):
        out = F.when(F.coalesce(text.contains(keyword), F.lit(False)), F.lit(label)).otherwise(out)
    return out


def concat_label(*parts: Column | str) -> Column:
    """Concatenate strings and numbers as text; any null part makes the whole label null."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(*cols)
