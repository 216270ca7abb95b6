"""Value cleaning and URL expressions on literal edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlframe.functions import normalize as N
from crawlframe.functions import urls as U


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "token, expected",
    [
        ("12", 12),
        ("1.5B", 1_500_000_000),
        ("850K", 850_000),
        ("4.1M", 4_100_000),
        ("1.2345K", 1234),
        ("5.4M", 5_400_000),
        ("1,234", None),
        ("1.5", None),
        ("2m", None),
        ("+5", None),
        ("-5", None),
        ("99999999999999999999", None),
    ],
)
def test_abbreviated_counts(spark, token, expected):
    assert one(spark, N.abbreviated_count(F.lit(token))) == expected


@pytest.mark.parametrize(
    "text, expected", [("87%", 87), ("0%", 0), (" 87% ", 87), ("87", None), ("8 7%", None), ("-3%", None)]
)
def test_percentages(spark, text, expected):
    assert one(spark, N.percentage(F.lit(text))) == expected


@pytest.mark.parametrize(
    "raw, text, seconds",
    [
        ("PT00H12M34S", "00:12:34", 754),
        ("PT1H02M03S", "02:03", 3723),
        ("PT5M7S", "", 307),
        ("PT45S", "45", 45),
        ("P1D", "", None),
        ("PT", "", None),
        ("PT5.5S", "", None),
    ],
)
def test_durations(spark, raw, text, seconds):
    assert one(spark, N.duration_text(F.lit(raw))) == text
    assert one(spark, N.duration_seconds(F.lit(raw))) == seconds


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-01-31T23:30:00-05:00", dt.date(2024, 1, 31)),
        ("1998-10-03", dt.date(1998, 10, 3)),
        ("2024-02-30T00:00:00", None),
        ("yesterday", None),
    ],
)
def test_dates_without_zone_shift(spark, raw, expected):
    assert one(spark, N.calendar_date(F.lit(raw))) == expected


@pytest.mark.parametrize("raw, expected", [("1,370", 1370), ("57678", 57678), ("1.5", None), ("", None), ("x", None)])
def test_grouped_counts(spark, raw, expected):
    assert one(spark, N.grouped_count(F.lit(raw))) == expected


@pytest.mark.parametrize(
    "text, rank, token",
    [("  42 ", 42, "42"), ("x", None, "x"), ("9 Videos", None, "9"), ("\n\t7 ", 7, "7"), ("", None, None)],
)
def test_integers_and_tokens(spark, text, rank, token):
    assert one(spark, N.to_long(N.trim_ws(F.lit(text)))) == rank
    assert one(spark, N.first_token(F.lit(text))) == token


@pytest.mark.parametrize(
    "href, absolute",
    [
        ("/watch.php?key=v1", "https://media.example.com/watch.php?key=v1"),
        ("https://media.example.com/x", "https://media.example.com/x"),
        ("HTTP://MEDIA.example.com/x", "HTTP://MEDIA.example.com/x"),
        ("x", "https://media.example.comx"),
    ],
)
def test_absolutize(spark, href, absolute):
    assert one(spark, U.absolutize(F.lit(href))) == absolute


@pytest.mark.parametrize(
    "href, kind, slug",
    [
        ("/creator/performer-fan", "creator", "performer-fan"),
        ("/creator/c3/", "creator", "c3"),
        ("https://media.example.com/performer/ana?x=1", "performer", "ana"),
        ("/performer/", "performer", None),
        ("/people", None, None),
    ],
)
def test_profile_identity(spark, href, kind, slug):
    k, s = U.profile_identity(F.lit(href))
    assert one(spark, k) == kind
    assert one(spark, s) == slug


def test_link_tests_are_case_sensitive_and_overlap(spark):
    tests = {name: one(spark, fn(F.lit("https://i.cdn.example.com/videos/1.jpg"))) for name, fn in U.LINK_TESTS.items()}
    assert tests["is_video_photo"] and tests["is_profile_photo"] and not tests["is_photo"]
    assert not one(spark, U.is_photo(F.lit("https://i.cdn.example.com/pics/albums/a.JPG")))
    assert not one(spark, U.is_photo(F.lit("https://i.cdn.example.com/pics/albums/a.jpg?x=1")))
    assert one(spark, U.is_photo(F.lit("https://i.cdn.example.com/pics/albums/a.jpg")))
    assert not one(spark, U.is_album(F.lit("/albums/city")))


@pytest.mark.parametrize(
    "url, kind, listing, page",
    [
        ("https://media.example.com/people?page=3", "profiles", "https://media.example.com/people", 3),
        ("https://media.example.com/video/search?search=a+b&p=homemade&page=2", "videos",
         "https://media.example.com/video/search?search=a+b&p=homemade", 2),
        ("https://media.example.com/video?page=2&o=mv", "videos", "https://media.example.com/video?o=mv", 2),
        ("https://media.example.com/albums/?search=&page=1", "albums", "https://media.example.com/albums/?search=", 1),
        ("https://media.example.com/creator/x/videos?page=x", "profile_videos", "https://media.example.com/creator/x/videos", None),
        ("http://MEDIA.example.com/watch.php?key=v1", "video_detail", None, None),
        ("https://media.example.com/watch.php", "other", None, None),
        ("https://media.example.com/album/7", "album", None, None),
        ("https://media.example.com/photo/7", "preview", None, None),
    ],
)
def test_page_kinds(spark, url, kind, listing, page):
    k = U.page_kind(F.lit(url))
    assert one(spark, k) == kind
    assert one(spark, U.listing_id(F.lit(url), k)) == listing
    assert one(spark, U.page_number(F.lit(url))) == page
