"""The word index against reading every video's texts, and which of its partitions a search reads."""

import datetime
import random

from crawlframe.jobs import search_index as X
from crawlframe.session import materialize

VIDEOS = (
    "video_key string, title string, accurate_views long, duration_s long, upload_date date, production string, tags array<string>, "
    "categories array<string>, url string, rating long"
)
WORDS = ["red", "Redwood", "ox", "fox den", "Zoë", "a", "%_", "tree house", "RED"]


def made_videos(rng):
    for i in range(150):
        some = lambda: [rng.choice(WORDS) for _ in range(rng.randrange(3))]
        number = lambda: rng.choice([None, *range(9)])
        day = rng.choice([None, datetime.date(2026, 1, 1 + i % 9)])
        yield (
            f"v{i:03}", rng.choice([None, "", " ".join(some())]), number(), number(), day, rng.choice([None, "professional", "homemade"]),
            rng.choice([None, [*some(), None]]), some(), "u", number(),
        )


def plainly(videos, request):
    """A request's results from every video's texts."""
    _, search, facet, code, page, quantity = request
    hits = []
    for key, title, views, seconds, day, production, tags, categories, _, rating in videos:
        texts = [t.lower() for t in [title, *(tags or []), *categories] if t]
        if all(any(w in t for t in texts) for w in (search or "").lower().split()) and facet in (None, production):
            value = {"mv": views, "tr": rating, "lg": seconds, "mr": day and day.toordinal(), "cm": day and day.toordinal()}.get(code)
            hits.append((value is None, -(value or 0), key, title))
    skip = 40 * (max(page or 1, 1) - 1)
    shown = sorted(hits, key=lambda h: h[:3])[skip : skip + max(quantity or 1, 1)]
    return [(request[0], seq, key, title, len(hits)) for seq, (_, _, key, title) in enumerate(shown, 1)]


def test_same_results_as_reading_every_text(spark, scratch_dir):
    rng = random.Random(4)
    videos = list(made_videos(rng))
    searches = [None, "", "red", "RED ox", "o", "zoë", "e h", "%", "missing", "wood red a", "den\tfox"]
    requests = [
        (i, rng.choice(searches), rng.choice([None, None, "professional"]), rng.choice([None, "mv", "tr", "lg", "mr", "cm", "ht"]), rng.choice([None, -1, 1, 2]), rng.choice([None, 0, 3, 50]))
        for i in range(120)
    ]
    X.write_search_index(spark.createDataFrame(videos, VIDEOS), f"{scratch_dir}/index")
    asked = spark.createDataFrame(requests, "request_id long, search string, facet string, sort_code string, page int, quantity int")
    got = sorted(tuple(r) for r in X.answer_requests(spark, f"{scratch_dir}/index", asked).collect())
    assert got == sorted(row for r in requests for row in plainly(videos, r))


def test_only_matching_partitions_are_read(spark, scratch_dir):
    X.write_search_index(spark.createDataFrame(list(made_videos(random.Random(5))), VIDEOS), f"{scratch_dir}/index")
    wanted = spark.createDataFrame([("redwood",)], "piece string").withColumn("part", X.partition_of("piece"))
    rows = X.read_parts(spark, f"{scratch_dir}/index", "pieces", wanted)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [part" in plan
    assert len(rows.inputFiles()) >= 1 and rows.select("part").distinct().count() <= 1


def test_matches_are_counted_without_storing_them(spark, scratch_dir, monkeypatch):
    # Every search finds every video, and pages of results begin and end inside blocks.
    title = " ".join(f"w{i}" for i in range(60))
    videos = [(f"v{i:03}", title, i, None, None, None, None, [], "u", None) for i in range(200)]
    requests = [(i, f"w{i}", None, "mv", 1 + i % 3, 70) for i in range(60)]
    stored = []

    def counted(rows):
        rows = materialize(rows)
        stored.append(rows.count())
        return rows

    monkeypatch.setattr(X, "materialize", counted)
    monkeypatch.setattr(X, "BLOCK", 16, raising=False)
    monkeypatch.setattr(X, "GROUP_SEARCHES", 7, raising=False)
    X.write_search_index(spark.createDataFrame(videos, VIDEOS), f"{scratch_dir}/index")
    asked = spark.createDataFrame(requests, "request_id long, search string, facet string, sort_code string, page int, quantity int")
    got = sorted(tuple(r) for r in X.answer_requests(spark, f"{scratch_dir}/index", asked).collect())
    assert got == sorted(row for r in requests for row in plainly(videos, r))
    assert max(stored) < len(videos) * len(requests) / 10
