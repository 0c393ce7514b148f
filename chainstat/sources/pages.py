"""Extraction of events, courses, players and results from stored tournament-site pages.

Input is a table of stored pages ``(page_id, url, html, fetched_at)``; nothing
is fetched. The markup of these pages is flat (no nested tables), so tags,
tables, rows and cells are cut out with built-in regular-expression functions
that run inside the JVM: no Python parser and no UDF in the hot path.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.operators import keep_one

TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
HEAD_CELL = r"(?is)<th\b[^>]*>(.*?)</th>"
CELL = r"(?is)<td\b[^>]*>(.*?)</td>"
LINK = r"(?is)<a\b[^>]*href=\"([^\"]*)\"[^>]*>(.*?)</a>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# Characters by entity name, as HTML defines them; a no-break space reads as a plain one.
ENTITY_NAMES = json.dumps({name: char for name, char in html5.items() if name.endswith(";")} | {"nbsp;": " "})


def _numeric_char(ref: Column) -> Column:
    """The character of a numeric reference such as '&#233;' or '&#xE9;' (NULL if not a valid code point).

    The code point is written as four big-endian bytes and decoded as UTF-32.
    """
    digits = F.regexp_extract(ref, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
    is_hex = F.lower(F.substring(ref, 3, 1)) == "x"
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long")
    valid = (code >= 1) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def decode_entities(c) -> Column:
    """Decode numeric and named character references, each once: what decoding yields is not decoded again."""
    s = _col(c)
    names = F.from_json(F.lit(ENTITY_NAMES), "map<string,string>")

    def char(ref: Column) -> Column:
        return F.coalesce(F.when(ref.startswith("&#"), _numeric_char(ref)).otherwise(F.get(F.map_values(F.map_filter(
            names, lambda k, _: F.concat(F.lit("&"), k) == ref)), F.lit(0))), ref)

    parts = F.zip_with(F.split(s, REFERENCE, -1), F.regexp_extract_all(s, F.lit(REFERENCE), 0),
                       lambda part, ref: F.when(ref.isNull(), part).otherwise(F.concat(part, char(ref))))
    return F.when(s.contains("&"), F.array_join(parts, "")).otherwise(s)


def strip_tags(c) -> Column:
    return F.regexp_replace(_col(c), r"(?s)<[^>]*>", "")


def text(c) -> Column:
    """Visible text of a markup fragment: tags removed, entities decoded, trimmed."""
    return F.regexp_replace(decode_entities(strip_tags(c)), r"^[\s\h]+|[\s\h]+$", "")


def first_match(c, pattern: str, group: int = 1) -> Column:
    """The first match of ``pattern`` (a group of it), or NULL when there is none."""
    return F.get(F.regexp_extract_all(_col(c), F.lit(pattern), group), 0)


def with_path(pages: DataFrame) -> DataFrame:
    return pages.select("*", F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit("")).alias("path"),
                        F.try_parse_url("url", F.lit("QUERY")).alias("query"))


def last_segment(href) -> Column:
    return F.regexp_extract(_col(href), r"([^/?#]+)/?(?:[?#].*)?$", 1)


def _element_with_class(tag: str, cls: str) -> str:
    return rf"(?is)<{tag}\b[^>]*class=\"[^\"]*\b{cls}\b[^\"]*\"[^>]*>(.*?)</{tag}>"


def event_listings(pages: DataFrame) -> DataFrame:
    """Events on event-search pages, one row per ``div.tournament-item`` with a link."""
    p = with_path(pages).where(F.col("path") == "/tour/search")
    items = p.select("page_id", F.explode(F.regexp_extract_all(
        "html", F.lit(_element_with_class("div", "tournament-item")), 1)).alias("item"))
    href = first_match("item", LINK, 1)
    return (items.where(href.isNotNull())
            .select("page_id", last_segment(href).alias("event_id"), text(first_match("item", LINK, 2)).alias("name"),
                    href.alias("url"),
                    text(first_match("item", _element_with_class("span", "date"))).alias("date_text"),
                    text(first_match("item", _element_with_class("span", "location"))).alias("location")))


def course_listings(pages: DataFrame) -> DataFrame:
    p = with_path(pages).where(F.col("path") == "/course-directory")
    items = p.select("page_id", F.explode(F.regexp_extract_all(
        "html", F.lit(_element_with_class("div", "course-item")), 1)).alias("item"))
    href = first_match("item", LINK, 1)
    return (items.where(href.isNotNull())
            .select("page_id", last_segment(href).alias("course_id"), text(first_match("item", LINK, 2)).alias("name"),
                    href.alias("url")))


def course_details(pages: DataFrame) -> DataFrame:
    p = with_path(pages).where(F.col("path").rlike(r"^/course-directory/course/[^/]+/?$"))
    return p.select("page_id", F.regexp_extract("path", r"^/course-directory/course/([^/]+)", 1).alias("course_id"),
                    F.nullif(text(first_match("html", _element_with_class("h1", "course-name"))),
                             F.lit("")).alias("name"))


def _headers(table: Column) -> Column:
    """Trimmed header texts; a blank header becomes Col_<i>; repeats get a position suffix."""
    raw = F.transform(F.regexp_extract_all(table, F.lit(HEAD_CELL), 1), lambda h: text(h))
    named = F.transform(raw, lambda h, i: F.when(h == "", F.concat(F.lit("Col_"), i.cast("string"))).otherwise(h))
    return F.transform(named, lambda h, i: F.when(F.array_position(F.slice(named, 1, i), h) > 0,
                                                  F.concat(h, F.lit("_"), i.cast("string"))).otherwise(h))


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per table of each page: position, headers, lower-cased header text, raw body."""
    t = pages.select("*", F.posexplode(F.regexp_extract_all("html", F.lit(TABLE), 1)).alias("table_index", "table"))
    headers = _headers(F.col("table"))
    return t.select("*", headers.alias("headers"), F.lower(F.array_join(headers, " ")).alias("header_text"))


def table_rows(tables: DataFrame) -> DataFrame:
    """Data rows (rows with td cells) of each table, with trimmed cell texts."""
    rows = tables.select("*", F.regexp_extract_all("table", F.lit(ROW), 1).alias("_rows"))
    data = rows.select("*", F.filter("_rows", lambda r: r.rlike(r"(?i)<td\b")).alias("_data")).drop("_rows")
    return (data.select("*", F.posexplode("_data").alias("row_index", "row")).drop("_data")
            .withColumn("raw_cells", F.regexp_extract_all("row", F.lit(CELL), 1))
            .withColumn("cells_text", F.transform("raw_cells", lambda c: text(c))))


def _mentions(c: Column, words: list[str]) -> Column:
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.contains(c, w))


def division_results(pages: DataFrame) -> DataFrame:
    """Rows of every results table on event pages whose header mentions place, points, name, pdga or rating."""
    p = with_path(pages).where(F.col("path").startswith("/tour/event/"))
    t = page_tables(p).where(_mentions(F.col("header_text"), ["place", "points", "name", "pdga", "rating"]))
    r = table_rows(t).where(F.size("cells_text") >= F.size("headers"))
    return r.select("page_id", F.col("table_index").cast("int"), F.col("row_index").cast("int"),
                    F.map_from_arrays("headers", F.slice("cells_text", 1, F.size("headers"))).alias("cells"))


def _to_int(c: Column) -> Column:
    return (F.regexp_replace(c, r"[\s,]", "")).try_cast("int")


def _cell(*names: str) -> Column:
    """The cell under the first header of each name, whatever its case; headers may repeat."""
    headers = F.transform("headers", lambda h: F.lower(h))
    return F.coalesce(*[F.get("cells_text", F.array_position(headers, n).cast("int") - 1) for n in names])


# Subpages holding event results, in the order they are tried.
RESULT_PAGES = ["", "/results", "/final-results", "/leaderboard"]


def event_results(pages: DataFrame) -> DataFrame:
    """Per event, rows of the first usable results table on the event page or its results subpages.

    A table is usable when its header mentions place, player, pdga, score,
    rating or name and it is not a status table; status rows are skipped and
    rows must match the header width. The newest fetch of each URL is used.
    """
    p = with_path(pages).where(F.col("path").rlike(r"^/tour/event/[^/]+(/(results|final-results|leaderboard))?/?$"))
    p = keep_one(p, ["url"], [F.col("fetched_at").desc(), F.col("page_id").desc()])
    p = p.withColumn("event_id", F.regexp_extract("path", r"^/tour/event/([^/]+)", 1)).withColumn(
        "subpage", F.regexp_extract("path", r"^/tour/event/[^/]+(/[a-z-]+)?/?$", 1))
    prio = F.array_position(F.array(*[F.lit(s) for s in RESULT_PAGES]), F.col("subpage"))
    status_words = ["status", "total players", "event complete"]
    t = page_tables(p.withColumn("priority", prio))
    t = t.where(_mentions(F.col("header_text"), ["place", "player", "pdga", "score", "rating", "name"])
                & ~_mentions(F.col("header_text"), status_words))
    rows = table_rows(t).where((F.size("cells_text") == F.size("headers"))
                               & ~_mentions(F.lower(F.array_join("cells_text", " ")), status_words))
    first = (rows.groupBy("event_id").agg(F.min(F.struct("priority", "table_index")).alias("_first")))
    chosen = rows.join(first, "event_id").where(
        (F.col("priority") == F.col("_first.priority")) & (F.col("table_index") == F.col("_first.table_index")))
    cells = F.map_from_arrays("headers", "cells_text")
    return chosen.select(
        "event_id", "page_id", "url", F.col("table_index").cast("int"), F.col("row_index").cast("int"),
        cells.alias("cells"),
        _to_int(_cell("place")).alias("place"), _to_int(_cell("score")).alias("score"),
        _to_int(_cell("rating")).alias("rating"), _to_int(_cell("total")).alias("total"),
        _to_int(_cell("final")).alias("final"))


# Date forms tried in order on event pages: M/D/YYYY, YYYY-MM-DD, 'Month D, YYYY'.
DATE_PATTERNS = [(r"(\d{1,2}/\d{1,2}/\d{4})", "M/d/yyyy"), (r"(\d{4}-\d{2}-\d{2})", "yyyy-MM-dd"),
                 (r"([A-Za-z]+ \d{1,2},? \d{4})", "MMMM d, yyyy")]
DIVISION_CODES = r"\b(MPO|FPO|MA[1-4]|FA[1-4]|MP[4-5]|FP[4-5]|MJ[1-8]|FJ[1-8])\b"
ELEMENT = r"(?is)<(p|div|span|li|td|h[1-6])\b[^>]*>([^<]*)</\1>"


def _parse_date(s: Column) -> Column:
    return F.coalesce(*[F.try_to_date(s, fmt) for _, fmt in DATE_PATTERNS],
                      F.try_to_date(F.regexp_replace(s, ",", ""), "MMMM d yyyy"))


def _dates(html: Column) -> Column:
    """The matches of the first date pattern that matches anything."""
    found = [F.regexp_extract_all(html, F.lit(p), 1) for p, _ in DATE_PATTERNS]
    expr = F.when(F.size(found[0]) > 0, found[0])
    for f in found[1:]:
        expr = expr.when(F.size(f) > 0, f)
    return F.coalesce(expr, F.array().cast("array<string>"))


def event_details(pages: DataFrame) -> DataFrame:
    """Per event page: name, first two dates, location, state, divisions and course mentions."""
    p = with_path(pages).where(F.col("path").rlike(r"^/tour/event/[^/]+/?$"))
    elements = F.transform(F.regexp_extract_all("html", F.lit(ELEMENT), 2), lambda e: text(e))
    located = F.filter(elements, lambda e: e.rlike(r"(?i)location|venue|address"))
    location = F.get(located, 0)
    divs = F.filter(elements, lambda e: e.rlike(r"(?i)div"))
    codes = F.flatten(F.transform(divs, lambda e: F.regexp_extract_all(e, F.lit(DIVISION_CODES), 1)))
    courses = F.filter(elements, lambda e: e.rlike(r"(?i)course|hole"))
    dates = _dates(F.col("html"))
    return p.select(
        "page_id", F.regexp_extract("path", r"^/tour/event/([^/]+)", 1).alias("event_id"),
        F.coalesce(text(first_match("html", r"(?is)<h1\b[^>]*>(.*?)</h1>")),
                   text(first_match("html", r"(?is)<title\b[^>]*>(.*?)</title>"))).alias("name"),
        _parse_date(F.get(dates, 0)).alias("start_date"), _parse_date(F.get(dates, 1)).alias("end_date"),
        location.alias("location"),
        F.nullif(F.regexp_extract(location, r"([A-Z]{2})\s*$", 1), F.lit("")).alias("state"),
        F.array_sort(F.array_distinct(codes)).alias("divisions"),
        F.array_distinct(courses).alias("courses"))


def player_ratings(pages: DataFrame) -> DataFrame:
    """Name and current rating from each player page (rating 0 when none is found)."""
    p = with_path(pages).where(F.col("path").rlike(r"^/player/[^/]+/?$"))
    h1 = F.filter(F.transform(F.regexp_extract_all("html", F.lit(r"(?is)<h1\b[^>]*>(.*?)</h1>"), 1), text), lambda h: h.contains("#"))
    plain = text(F.col("html"))
    rating = F.coalesce(
        (first_match(plain, r"(?i)Current Rating:\s*(\d+)")).try_cast("int"),
        (first_match(plain, r"(?i)Rating:\s*(\d+)")).try_cast("int"),
        (first_match(plain, r"(?i)\b(\d{3,4})\s?rating")).try_cast("int"),
        F.lit(0))
    return p.select("page_id", F.regexp_extract("path", r"^/player/([^/]+)", 1).alias("member_no"),
                    F.nullif(F.rtrim(F.substring_index(F.get(h1, 0), "#", 1)), F.lit("")).alias("name"),
                    rating.alias("rating"))


def player_history(pages: DataFrame) -> DataFrame:
    """Event rows of the first history table on each player page."""
    p = with_path(pages).where(F.col("path").rlike(r"^/player/[^/]+/?$"))
    t = page_tables(p).where(_mentions(F.col("header_text"), ["place", "points", "tournament", "dates"]))
    t = keep_one(t, ["page_id"], [F.col("table_index")])
    r = table_rows(t)
    link = F.get(F.col("raw_cells"), 2)
    href = first_match(link, LINK, 1)
    place = (F.get(F.col("cells_text"), 0)).try_cast("int")
    ok = place.isNotNull() & F.coalesce(href.rlike(r"/tour/event/[^/#?]+"), F.lit(False))
    return r.where(ok).select(
        "page_id", F.regexp_extract("path", r"^/player/([^/]+)", 1).alias("member_no"),
        F.regexp_extract(href, r"/tour/event/([^/#?]+)", 1).alias("event_id"),
        F.nullif(F.regexp_extract(href, r"#(.*)$", 1), F.lit("")).alias("division"),
        text(first_match(link, LINK, 2)).alias("event_name"), place.alias("place"),
        F.coalesce((F.get(F.col("cells_text"), 1)).try_cast("double"), F.lit(0.0)).alias("points"),
        F.get(F.col("cells_text"), 3).alias("tier"), F.get(F.col("cells_text"), 4).alias("dates"),
        F.col("row_index").alias("_row"))


def live_round_scores(pages: DataFrame) -> DataFrame:
    """Rows of live score pages (rounds 1-4) tagged with event, division and round."""
    p = with_path(pages).where(F.col("path").rlike(r"^/live/event/[^/]+/[^/]+/scores/?$"))
    rnd = (F.regexp_extract(F.coalesce("query", F.lit("")), r"(?:^|&)round=(\d+)", 1)).try_cast("int")
    p = p.withColumn("round", rnd).where(F.col("round").between(1, 4))
    t = page_tables(p).where(_mentions(F.col("header_text"), ["place", "player", "pdga", "score", "rating"]))
    t = keep_one(t, ["page_id"], [F.col("table_index")])
    r = table_rows(t).where(F.size("cells_text") == F.size("headers"))
    pdga = _cell("pdga", "pdga#", "pdga #")
    return r.select(
        "page_id", F.regexp_extract("path", r"^/live/event/([^/]+)/", 1).alias("event_id"),
        F.regexp_extract("path", r"^/live/event/[^/]+/([^/]+)/", 1).alias("division"), "round",
        F.col("row_index").cast("int"), _to_int(_cell("place")).alias("place"),
        _cell("player", "name").alias("player"),
        F.nullif(F.regexp_replace(pdga, r"\D", ""), F.lit("")).alias("member_no"),
        _to_int(_cell("rating")).alias("rating"), _to_int(_cell("score")).alias("score"),
        _to_int(_cell("total")).alias("total"))


def event_standings(pages: DataFrame) -> DataFrame:
    """Final standings of every event division, put together from the newest score page of each round.

    Competitors are known by member number, else by name. Those who lack a score in any round of the division have no place.
    """
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = live_round_scores(pages).join(fetched, "page_id")
    rnd = ["event_id", "division", "round"]
    newest = rows.groupBy(*rnd).agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    rows = rows.join(newest, rnd).where(F.col("page_id") == F.col("newest.page_id"))
    held = newest.groupBy("event_id", "division").agg(F.count("*").alias("rounds"))
    named = rows.withColumn("competitor", F.coalesce("member_no", F.nullif("player", F.lit("")))).where("competitor is not null")
    first = named.groupBy(*rnd, "competitor").agg(F.min_by(F.struct("player", "score"), "row_index").alias("row"))
    scored = F.col("row.score").isNotNull()
    totals = first.groupBy("event_id", "division", "competitor").agg(
        F.max_by("row.player", "round").alias("player"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(scored, F.struct("round", "row.score"))))).alias("round_scores"),
        F.sum("row.score").alias("total"))
    full = totals.join(held, ["event_id", "division"]).withColumn("full", F.size("round_scores") == F.col("rounds"))
    ranked = Window.partitionBy("event_id", "division", "full").orderBy("total")
    return full.select("event_id", "division", "competitor", "player", "round_scores", "total",
                       F.when(F.col("full"), F.rank().over(ranked)).alias("place"))


EVENT_PATH = r"^/tour/event/([^/]+)(/results|/final-results|/leaderboard)?/?$"
# A heading or a whole table, in page order.
HEADING_OR_TABLE = r"(?is)<h3\b[^>]*>|<table\b[^>]*>.*?</table>"


def newest_pages(pages: DataFrame) -> DataFrame:
    """The latest non-empty page of every URL."""
    return keep_one(pages.where("length(trim(html)) > 0"), ["url"], [F.col("fetched_at").desc(), F.col("page_id").desc()])


def division_standings(pages: DataFrame) -> DataFrame:
    """One row per event, division and member from the results tables of the given event pages.

    A heading of class division names the division of the table after it. Where a member has several rows in a
    division, the first counts: pages in the order of RESULT_PAGES, then as on the page.
    """
    p = with_path(pages).where(F.col("path").rlike(EVENT_PATH)).select(
        F.regexp_extract("path", EVENT_PATH, 1).alias("event_id"), "url",
        F.array_position(F.array(*[F.lit(s) for s in RESULT_PAGES]), F.regexp_extract("path", EVENT_PATH, 2)).alias("priority"),
        F.regexp_extract_all("html", F.lit(HEADING_OR_TABLE), 0).alias("parts"))
    before = F.get("parts", F.col("table_index") - 1)
    t = p.select("*", F.posexplode("parts").alias("table_index", "table")).where(
        ~F.lower("table").startswith("<h3") & F.lower(before).startswith("<h3") & before.rlike(r"(?i)\bclass\s*=\s*[\"'][^\"']*\bdivision\b"))
    t = t.withColumn("division", text(F.regexp_extract(before, r"(?i)\bid\s*=\s*[\"']([^\"']*)[\"']", 1))).withColumn("headers", F.transform(
        F.regexp_extract_all("table", F.lit(HEAD_CELL), 1), text)).drop("parts")
    link = r"(?is)<a\b[^>]*href\s*=\s*[\"'][^\"']*/player/([^/\"'?#]+)[^\"']*[\"'][^>]*>(.*?)</a>"
    r = table_rows(t).where((F.size("cells_text") >= F.size("headers")) & F.col("row").rlike(link))
    number = lambda name: F.regexp_extract(_cell(name), r"^T?(\d+)$", 1).try_cast("int")
    rows = r.select("event_id", "division", F.regexp_extract("row", link, 1).alias("member_no"), F.struct(
        "priority", "url", "table_index", "row_index").alias("place_on_site"), F.struct(
        text(F.regexp_extract("row", link, 2)).alias("player"), number("place").alias("place"), number("total").alias("total")).alias("result"))
    return rows.groupBy("event_id", "division", "member_no").agg(F.min_by("result", "place_on_site").alias("result"))


def refresh_event_results(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Results of every event division after a later crawl, each marked as added, removed, changed or the same.

    Both states are read whole from the newest page of each URL, so a page that came back with other markup but the
    same results changes nothing.
    """
    key = ["event_id", "division", "member_no"]
    old = division_standings(newest_pages(pages)).withColumnRenamed("result", "old")
    new = division_standings(newest_pages(pages.unionByName(updates))).withColumnRenamed("result", "new")
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.equal_null("old", "new"), "same").otherwise("changed"))
    return old.join(new, key, "full").select(*key, F.coalesce("new", "old").alias("result"), status.alias("status")).select(*key, "result.*", "status")


# Divisions whose round-one scores are tracked per event.
MAIN_DIVISIONS = ["MPO", "MA1", "MA2", "MA3", "MA40", "MA50"]


def event_divisions(scores: DataFrame) -> DataFrame:
    return (scores.where((F.col("round") == 1) & F.col("division").isin(MAIN_DIVISIONS))
            .select("event_id", "division").distinct())


def member_numbers(roster: DataFrame) -> DataFrame:
    """Roster users whose member number has digits, with the digits."""
    digits = F.regexp_replace(F.coalesce("pdga_id", F.lit("")), r"\D", "")
    return roster.select("name", F.nullif(digits, F.lit("")).alias("member_no")).where(F.col("member_no").isNotNull())


def member_profiles(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Roster users with a member number, with rating and history from their newest player page."""
    ratings = player_ratings(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    newest = keep_one(ratings, ["member_no"], [F.col("fetched_at").desc(), F.col("page_id").desc()])
    hist = player_history(pages).groupBy("page_id").agg(
        F.count("*").alias("events"), F.max_by("event_id", "_row").alias("last_event_id"))
    prof = newest.join(hist, "page_id", "left").select(
        "member_no", F.col("name").alias("player_name"), "rating", "events", "last_event_id")
    return member_numbers(roster).join(prof, "member_no", "left").select(
        "name", "member_no", "player_name", "rating",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "last_event_id")


def course_index(pages: DataFrame) -> DataFrame:
    """Course names mentioned as 'Course: <name>' on event pages, with their events and date span."""
    p = with_path(pages).where(F.col("path").rlike(r"^/tour/event/[^/]+/?$"))
    elements = F.transform(F.regexp_extract_all("html", F.lit(ELEMENT), 2), lambda e: text(e))
    names = F.transform(F.filter(elements, lambda e: e.rlike(r"^Course:\s*\S")),
                        lambda e: F.trim(F.regexp_replace(e, r"^Course:", "")))
    any_form = "(" + "|".join(pattern.strip("()") for pattern, _ in DATE_PATTERNS) + ")"
    dates = F.filter(F.transform(F.regexp_extract_all("html", F.lit(any_form), 1), _parse_date), lambda d: d.isNotNull())
    m = p.select(F.regexp_extract("path", r"^/tour/event/([^/]+)", 1).alias("event_id"),
                 F.get(dates, 0).alias("event_date"), F.explode(names).alias("course_name"))
    return m.groupBy("course_name").agg(
        F.array_sort(F.collect_set("event_id")).alias("events"), F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"))


def crawl_summary(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Counts of users, players, events, courses and result rows extracted from the pages."""
    def one(item: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("count")).select(F.lit(item).alias("item"), "count")
    events = (event_listings(pages).select("event_id").unionByName(player_history(pages).select("event_id"))
              .unionByName(live_round_scores(pages).select("event_id")).where("event_id is not null").distinct())
    courses = (course_listings(pages).select("course_id").unionByName(course_details(pages).select("course_id"))
               .where("course_id is not null").distinct())
    parts = [one("users", member_numbers(roster)),
             one("players", player_ratings(pages).select("member_no").where("member_no is not null").distinct()),
             one("events", events), one("courses", courses), one("results", division_results(pages))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = ["event_listings", "course_listings", "course_details", "division_results", "event_results",
           "event_details", "player_ratings", "player_history", "live_round_scores", "event_standings",
           "refresh_event_results", "event_divisions",
           "member_profiles", "course_index", "crawl_summary"]
