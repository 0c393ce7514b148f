"""Refreshed tables against full rebuilds, and refreshed event results against an independent reading of the pages."""

import os
import re
from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pytest

from chainstat import jobs
from chainstat.sources.pages import refresh_event_results
from tests.cards import entry, player

PATHS = ["", "/results", "/final-results", "/leaderboard"]


class Results(HTMLParser):
    """Rows of results tables that follow a division heading."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.rows, self.division, self.heads, self.cells, self.text, self.member = [], None, None, None, None, None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "h3":
            self.division = attrs.get("id") if "division" in (attrs.get("class") or "").split() else None
        elif tag == "table":
            self.heads = []
        elif tag == "tr":
            self.cells, self.member = [], None
        elif tag in ("td", "th"):
            self.text = ""
        elif tag == "a" and (found := re.search(r"/player/([^/?#]+)", attrs.get("href") or "")):
            self.member = self.member or found[1]
            self.text = ""

    def handle_data(self, data):
        if self.text is not None:
            self.text += data

    def handle_endtag(self, tag):
        if tag == "a" and self.member:
            self.name = self.text.strip()
        elif tag == "th":
            self.heads.append(self.text.strip())
        elif tag == "td":
            self.cells.append(self.text.strip())
        elif tag == "tr" and self.cells and self.member and self.division is not None and len(self.cells) >= len(self.heads):
            number = lambda head: next((int(m[1]) if (m := re.fullmatch(r"T?(\d+)", c)) else None for h, c in zip(self.heads, self.cells) if h == head), None)
            self.rows.append((self.division, self.member, (self.name, number("Place"), number("Total"))))
        elif tag == "table":
            self.division = None


def read_results(pages: list) -> dict[tuple, tuple]:
    newest = {}
    for p in sorted((p for p in pages if p.html.strip()), key=lambda p: (p.fetched_at, p.page_id)):
        newest[p.url] = p.html
    found = {}
    for url in sorted(newest):
        if m := re.fullmatch(r"/tour/event/([^/]+)(/results|/final-results|/leaderboard)?", urlsplit(url).path):
            for i, (division, member, result) in enumerate(Results(newest[url]).rows):
                found.setdefault((m[1], division, member), []).append((PATHS.index(m[2] or ""), url, i, result))
    return {k: min(v)[-1] for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_event_results_equal_an_independent_reading(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages, updates = (jobs.read_table(spark, tables, t).collect() for t in ("scraped_pages", "event_page_updates"))
    old, new = read_results(pages), read_results(pages + updates)
    status = lambda k: "added" if k not in old else "removed" if k not in new else "same" if old[k] == new[k] else "changed"
    want = {(*k, *new.get(k, old.get(k)), status(k)) for k in old.keys() | new.keys()}
    assert {tuple(r) for r in jobs.refresh_event_results(spark, tables).collect()} == want


def test_only_real_changes_count(spark):
    def page(number, day, rows, path="", head="<tr><th>Place</th><th>Name</th><th>Total</th></tr>"):
        cells = "".join(f"<tr><td>{p}</td><td><a href='/player/{m}'>{n}</a></td><td>{t}</td></tr>" for p, m, n, t in rows)
        return (number, f"https://site.test/tour/event/7{path}", rows and f"<h3 id='MPO' class='division'>Open</h3><table>{head}{cells}</table>" or "", datetime(2024, 6, day))

    schema = "page_id long, url string, html string, fetched_at timestamp_ntz"
    pages = spark.createDataFrame([page(1, 1, [("1", "11", "J&eacute;r", 50), ("2", "12", "Bo", 52), ("3", "13", "Cy", 53)])], schema)
    updates = spark.createDataFrame([
        page(2, 2, [("&nbsp;1 ", "11", "J&#xE9;r", 50), ("T2", "12", "Bo &amp;amp; Co", "\n52"), ("DNF", "14", "Di", "")]),
        page(3, 3, []), page(4, 2, [("9", "11", "Later page", 1)], "/results")], schema)
    got = {tuple(r)[2:] for r in refresh_event_results(pages, updates).collect()}
    assert got == {("11", "Jér", 1, 50, "same"), ("12", "Bo &amp; Co", 2, 52, "changed"), ("13", "Cy", 3, 53, "removed"), ("14", "Di", None, None, "added")}
