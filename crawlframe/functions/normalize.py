"""Value cleaning as native column expressions.

Display texts scraped from pages become typed values here: counts with
``K``/``M``/``B`` suffixes, integers, percentages, ISO 8601 durations, dates and
grouped counts.  Bad input gives NULL; nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.site import MEDIA_SITE, SiteConfig

# White space as Python's str.strip()/str.split() see it.
WS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"
NON_WS = r"[^\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip white space (newlines and non-breaking spaces included) at both ends."""
    return F.regexp_replace(_c(c), f"^{WS}+|{WS}+$", "")


def first_token(c: Column | str) -> Column:
    """First white-space-separated token, NULL when the text is blank."""
    pattern = f"^{WS}*({NON_WS}+)"
    return F.when(_c(c).rlike(pattern), F.regexp_extract(_c(c), pattern, 1))


def to_long(c: Column | str) -> Column:
    """An optionally signed integer that fits 64 bits, else NULL."""
    x = _c(c)
    return F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast("bigint"))


def abbreviated_count(token: Column | str, site: SiteConfig = MEDIA_SITE) -> Column:
    """``850K`` -> 850000, ``4.1M`` -> 4100000, ``12`` -> 12, exactly.

    The token is an unsigned integer, or a decimal number directly followed by
    an upper-case suffix of ``site.count_suffixes``; any fraction beyond the
    suffix's digits is truncated.  Grouped digits, signs and lower-case
    suffixes give NULL.
    """
    t = _c(token)
    suffixes = "".join(s for s, _ in site.count_suffixes)
    pattern = r"^([0-9]+)(?:\.([0-9]+))?([" + suffixes + r"])$"
    whole = F.regexp_extract(t, pattern, 1).try_cast("bigint")
    frac = F.regexp_extract(t, pattern, 2)
    suffix = F.regexp_extract(t, pattern, 3)
    scaled = F.lit(None).cast("bigint")
    for s, exp in reversed(site.count_suffixes):
        frac_part = F.rpad(F.substring(frac, 1, exp), exp, "0").try_cast("bigint")
        value = F.try_add(F.try_multiply(whole, F.lit(10**exp)), frac_part)
        scaled = F.when(suffix == s, value).otherwise(scaled)
    return (
        F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
        .when(t.rlike(pattern), scaled)
        .cast("bigint")
    )


def percentage(c: Column | str) -> Column:
    """Integer before a required ``%``: ``87%`` -> 87, ``87`` -> NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]+%$"), F.regexp_extract(t, r"^([0-9]+)%$", 1).try_cast("bigint"))


def duration_text(c: Column | str) -> Column:
    """Every run of exactly two digits joined by ``:`` (``PT00H12M34S`` -> ``00:12:34``)."""
    return F.array_join(F.regexp_extract_all(_c(c), F.lit(r"(?<![0-9])[0-9]{2}(?![0-9])"), 0), ":")


def duration_seconds(c: Column | str) -> Column:
    """Seconds of an ISO 8601 time duration ``PT#H#M#S``; each unit optional."""
    x = _c(c)
    pattern = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$"

    def unit(i: int) -> Column:
        return F.coalesce(F.regexp_extract(x, pattern, i).try_cast("bigint"), F.lit(0).cast("bigint"))

    total = F.try_add(F.try_add(F.try_multiply(unit(1), F.lit(3600)), F.try_multiply(unit(2), F.lit(60))), unit(3))
    return F.when(x.rlike(pattern) & (x != "PT"), total).cast("bigint")


def calendar_date(c: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` in the text as a date, ignoring time and offset."""
    x = _c(c)
    pattern = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    return F.when(x.rlike(pattern), F.try_to_date(F.regexp_extract(x, pattern, 1), "yyyy-MM-dd"))


def grouped_count(c: Column | str) -> Column:
    """An integer written with thousands separators: ``1,370`` -> 1370."""
    return to_long(trim_ws(F.replace(_c(c), F.lit(","), F.lit(""))))
