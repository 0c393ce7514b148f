"""Page extraction jobs against an independent reading of the same pages with Python's HTML parser."""

import os

import pytest

from chainstat import jobs
from tests import page_reference as ref
from tests.compare import _close, _norm

CASES = ["player_ratings", "player_history", "event_listings", "live_round_scores", "division_results"]


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_page_job_matches_python_reading(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = jobs.read_table(spark, tables, "scraped_pages").select("page_id", "url", "html").collect()
    want = sorted((tuple(_norm(x) for x in r) for r in getattr(ref, name)(pages)), key=repr)
    got = _rows(getattr(jobs, name)(spark, tables))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_profiles_match_python_reading(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = jobs.read_table(spark, tables, "scraped_pages").select("page_id", "url", "html", "fetched_at").collect()
    roster = jobs.read_table(spark, tables, "roster").select("name", "pdga_id").collect()
    want = sorted((tuple(_norm(x) for x in r) for r in ref.member_profiles(roster, pages)), key=repr)
    got = _rows(jobs.member_profiles(spark, tables))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["course_index", "event_divisions"])
def test_page_summaries_match_python_reading(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = jobs.read_table(spark, tables, "scraped_pages").select("page_id", "url", "html").collect()
    want = sorted((tuple(_norm(x) for x in r) for r in getattr(ref, name)(pages)), key=repr)
    assert _rows(getattr(jobs, name)(spark, tables)) == want


def test_crawl_summary_counts_the_extracted_records(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.item: r["count"] for r in jobs.crawl_summary(spark, tables).collect()}
    roster = jobs.read_table(spark, tables, "roster").collect()
    events = set()
    for fn in (jobs.event_listings, jobs.player_history, jobs.live_round_scores):
        events |= {r.event_id for r in fn(spark, tables).select("event_id").collect() if r.event_id is not None}
    courses = set()
    for fn in (jobs.course_listings, jobs.course_details):
        courses |= {r.course_id for r in fn(spark, tables).select("course_id").collect() if r.course_id is not None}
    assert got == {
        "users": sum(1 for r in roster if any(ch.isdigit() for ch in (r.pdga_id or ""))),
        "players": jobs.player_ratings(spark, tables).select("member_no").distinct().count(),
        "events": len(events), "courses": len(courses),
        "results": jobs.division_results(spark, tables).count()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_results_match_python_reading(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = jobs.read_table(spark, tables, "scraped_pages").select("page_id", "url", "html", "fetched_at").collect()
    want = sorted((tuple(_norm(x) for x in r) for r in ref.event_results(pages)), key=repr)
    assert _rows(jobs.event_results(spark, tables)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_details_match_python_reading(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = jobs.read_table(spark, tables, "scraped_pages").select("page_id", "url", "html").collect()
    want = sorted((tuple(_norm(x) for x in r) for r in ref.event_details(pages)), key=repr)
    got = _rows(jobs.event_details(spark, tables))
    assert len(got) == len(want)
    assert got == want


def test_text_decodes_numeric_and_named_entities(spark):
    from chainstat.sources.pages import text

    # made-up markup for the test
    html = "<p>Caf&#233; &#xE9;t&#xe9; &#128512; &amp; &mdash; &#0; &#xD800;</p>"
    got = spark.createDataFrame([(html,)], "h string").select(text("h").alias("t")).first().t
    assert got == "Café été 😀 & — &#0; &#xD800;"


# Pages made up for the test, with the values that a reader of the page sees.
def _page(spark, url, html):
    return spark.createDataFrame([(1, url, html)], "page_id long, url string, html string").selectExpr("*", "timestamp_ntz'2024-01-01' AS fetched_at")


def test_page_text_is_decoded_once_and_trimmed(spark):
    from pyspark.sql import functions as F

    from chainstat.sources import pages

    cases = {"<b>\n Ren&eacute; &amp; Co&nbsp;</b>": "René & Co", "&#38;lt;": "&lt;", "&amp;lt;": "&lt;", "&nosuch; &#233;&#xE9;": "&nosuch; éé", "a & b": "a & b"}
    rows = spark.createDataFrame([(c,) for c in cases], "s string").select("s", pages.text(F.col("s")).alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_player_names_end_at_the_visible_number_sign(spark):
    from chainstat.sources import pages

    for html, name in (("<h1>Sean O&#39;Brien #12</h1>", "Sean O'Brien"), ('<h1><a href="#top">Ann Lee</a> #7</h1>', "Ann Lee")):
        assert pages.player_ratings(_page(spark, "https://x.org/player/12", html)).first().name == name


def test_repeated_headers_and_line_breaks_in_scores(spark):
    from chainstat.sources import pages

    html = "<table><tr><th>Place</th><th>place</th><th>Player</th></tr><tr><td>\n 3\n</td><td>9</td><td>\n A B\n</td></tr></table>"
    row = pages.live_round_scores(_page(spark, "https://x.org/live/event/5/MPO/scores?round=1", html)).first()
    assert (row.place, row.player) == (3, "A B")
    assert pages.event_results(_page(spark, "https://x.org/tour/event/5", html)).first().place == 3


def test_course_dates_are_the_first_on_the_page(spark):
    import datetime as dt

    from chainstat.sources import pages

    html = "<p>2024-05-01</p><p>Course: Elm Park</p><p>6/9/2024</p>"
    assert pages.course_index(_page(spark, "https://x.org/tour/event/5", html)).first().first_seen == dt.date(2024, 5, 1)
