"""The first items of a listing, without parsing the pages far beyond them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators import paging as P
from crawlframe.session import materialize
from crawlframe.site import MEDIA_SITE, SiteConfig
from crawlframe.sources import pages as S


def first_items(
    crawled: DataFrame,
    kind: str,
    page_number: Callable[[Column], Column],
    parse: Callable[[DataFrame], DataFrame],
    start: int,
    quantity: int,
    site: SiteConfig = MEDIA_SITE,
    per_page: int = 20,
) -> DataFrame:
    """Items of a listing from page ``start`` on: ``quantity`` or more, or all there are.

    ``page_number`` gives the number of the listing's own pages and NULL for
    any other URL; ``parse`` turns current pages into items.  The listing
    ends at its first missing page.  Pages are parsed in ranges.  The first
    is sized for ``per_page`` items a page, each further one by the items
    found so far and at least as large as all before it, so listings with few
    items on a page take few ranges.
    """

    def numbered(test: Callable[[Column], Column]) -> S.KindFilter:
        return S.KindFilter((kind,), site, lambda url: test(page_number(url)))

    known = S.current_urls(crawled, numbered(lambda n: n >= start))
    known = known.select(F.lit(kind).alias("kind"), page_number(F.col("url")).alias("page_num")).distinct()
    last = P.gapless_run(known, ["kind"], start).agg(F.max("page_num")).first()[0] or start - 1
    ranges, found, done = [], 0, 0
    size = -(-quantity // per_page)
    while not ranges or (start + done <= last and found < quantity):
        low, high = start + done, min(start + done + size - 1, last)
        items = materialize(parse(S.current_pages(crawled, numbered(lambda n: n.between(low, high)))))
        ranges.append(items)
        found += items.count()
        done += size
        size = max(done, (quantity - found) * done // found + 1 if found else 0)
    return reduce(DataFrame.unionByName, ranges)
