"""A small, independent reading of stored pages with the standard library's HTML parser.

Used only by tests, page by page on the driver, to check the Spark extraction jobs row by row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlparse

VOID = {"br", "img", "meta", "link", "input", "hr", "wbr", "source"}


class Node:
    def __init__(self, tag, attrs, parent=None):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def find_all(self, tag, cls=None):
        out = []
        for c in self.children:
            if isinstance(c, Node):
                if c.tag == tag and (cls is None or cls in (c.attrs.get("class") or "").split()):
                    out.append(c)
                out.extend(c.find_all(tag, cls))
        return out

    def find(self, tag, cls=None):
        found = self.find_all(tag, cls)
        return found[0] if found else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", [])
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


def path_of(url: str) -> str:
    return urlparse(url).path


def _table_headers(table: Node) -> list[str]:
    return [th.text().strip() for th in table.find_all("th")]


def _data_rows(table: Node) -> list[list[Node]]:
    return [tr.find_all("td") for tr in table.find_all("tr") if tr.find_all("td")]


def player_ratings(pages):
    out = []
    for page_id, url, html in pages:
        m = re.fullmatch(r"/player/(\d+)", path_of(url))
        if not m:
            continue
        doc = parse(html)
        name = next((h.text().split("#")[0].strip() for h in doc.find_all("h1") if "#" in h.text()), None)
        flat = re.sub(r"(?s)<[^>]*>", "", html or "")
        rating = 0
        for pat in (r"(?i)Current Rating:\s*(\d+)", r"(?i)Rating:\s*(\d+)", r"(?i)\b(\d{3,4})\s?rating"):
            r = re.search(pat, flat)
            if r:
                rating = int(r.group(1))
                break
        out.append((page_id, m.group(1), name, rating))
    return out


def player_history(pages):
    out = []
    for page_id, url, html in pages:
        m = re.fullmatch(r"/player/(\d+)", path_of(url))
        if not m:
            continue
        doc = parse(html)
        table = next((t for t in doc.find_all("table")
                      if any(w in " ".join(_table_headers(t)).lower() for w in ("place", "points", "tournament", "dates"))),
                     None)
        if table is None:
            continue
        for cells in _data_rows(table):
            if len(cells) < 5:
                continue
            place = cells[0].text().strip()
            link = next((a for a in cells[2].find_all("a") if re.search(r"/tour/event/[^/#?]+", a.attrs.get("href") or "")),
                        None)
            if not re.fullmatch(r"-?\d+", place) or link is None:
                continue
            href = link.attrs["href"]
            event_id = re.search(r"/tour/event/([^/#?]+)", href).group(1)
            division = href.split("#", 1)[1] if "#" in href else None
            try:
                points = float(cells[1].text().strip())
            except ValueError:
                points = 0.0
            out.append((page_id, m.group(1), event_id, division or None, link.text().strip(), int(place), points,
                        cells[3].text().strip(), cells[4].text().strip()))
    return out


def event_listings(pages):
    out = []
    for page_id, url, html in pages:
        if path_of(url) != "/tour/search":
            continue
        for item in parse(html).find_all("div", "tournament-item"):
            a = item.find("a")
            if a is None or a.attrs.get("href") is None:
                continue
            href = a.attrs["href"]
            date, loc = item.find("span", "date"), item.find("span", "location")
            out.append((page_id, re.sub(r"[?#].*$", "", href).rstrip("/").split("/")[-1], a.text().strip(), href,
                        date.text().strip() if date else None, loc.text().strip() if loc else None))
    return out


def _int_or_none(s: str):
    s = s.strip()
    return int(s) if re.fullmatch(r"-?\d+", s) else None


def live_round_scores(pages):
    out = []
    for page_id, url, html in pages:
        u = urlparse(url)
        m = re.fullmatch(r"/live/event/([^/]+)/([^/]+)/scores", u.path)
        rounds = parse_qs(u.query).get("round")
        if not m or not rounds or rounds[0] not in ("1", "2", "3", "4"):
            continue
        doc = parse(html)
        table = next((t for t in doc.find_all("table")
                      if any(w in " ".join(_table_headers(t)).lower() for w in ("place", "player", "pdga", "score", "rating"))),
                     None)
        if table is None:
            continue
        heads = [h.lower() for h in _table_headers(table)]
        rows = [r for r in _data_rows(table) if len(r) == len(heads)]

        def cell(cells, *names):
            for i, h in enumerate(heads):
                if h in names:
                    return cells[i].text().strip()
            return None

        for i, cells in enumerate(rows):
            pdga = cell(cells, "pdga", "pdga#", "pdga #")
            digits = re.sub(r"\D", "", pdga or "")
            out.append((page_id, m.group(1), m.group(2), int(rounds[0]), i,
                        _int_or_none(cell(cells, "place") or ""), cell(cells, "player", "name"), digits or None,
                        _int_or_none(cell(cells, "rating") or ""), _int_or_none(cell(cells, "score") or ""),
                        _int_or_none(cell(cells, "total") or "")))
    return out


def division_results(pages):
    out = []
    for page_id, url, html in pages:
        if not path_of(url).startswith("/tour/event/"):
            continue
        for t_index, table in enumerate(parse(html).find_all("table")):
            heads = [h or f"Col_{i}" for i, h in enumerate(_table_headers(table))]
            # a repeated header takes its position as a suffix, so every cell keeps its own key
            heads = [h if h not in heads[:i] else f"{h}_{i}" for i, h in enumerate(heads)]
            if not any(w in " ".join(heads).lower() for w in ("place", "points", "name", "pdga", "rating")):
                continue
            for r_index, cells in enumerate(_data_rows(table)):
                if len(cells) < len(heads):
                    continue
                out.append((page_id, t_index, r_index,
                            {h: c.text().strip() for h, c in zip(heads, cells)}))
    return out


def member_profiles(roster, pages):
    """roster rows (name, pdga_id); pages rows (page_id, url, html, fetched_at)."""
    fetched = {p[0]: p[3] for p in pages}
    ratings = player_ratings([p[:3] for p in pages])
    newest = {}
    for page_id, member_no, name, rating in ratings:
        key = (fetched[page_id], page_id)
        if member_no not in newest or key > newest[member_no][0]:
            newest[member_no] = (key, page_id, name, rating)
    history = defaultdict(list)
    for page_id, url, html in [p[:3] for p in pages]:
        m = re.fullmatch(r"/player/(\d+)", path_of(url))
        if not m:
            continue
        table = next((t for t in parse(html).find_all("table")
                      if any(w in " ".join(_table_headers(t)).lower() for w in ("place", "points", "tournament", "dates"))),
                     None)
        if table is None:
            continue
        for cells in _data_rows(table):
            if len(cells) < 5:
                continue
            link = next((a for a in cells[2].find_all("a") if re.search(r"/tour/event/[^/#?]+", a.attrs.get("href") or "")),
                        None)
            if re.fullmatch(r"-?\d+", cells[0].text().strip()) and link is not None:
                history[page_id].append(re.search(r"/tour/event/([^/#?]+)", link.attrs["href"]).group(1))
    out = []
    for name, pdga_id in roster:
        digits = re.sub(r"\D", "", pdga_id or "")
        if not digits:
            continue
        if digits in newest:
            _, page_id, player_name, rating = newest[digits]
            events = history.get(page_id, [])
            out.append((name, digits, player_name, rating, len(events), events[-1] if events else None))
        else:
            out.append((name, digits, None, None, 0, None))
    return out


MONTHS = {m: i for i, m in enumerate(["january", "february", "march", "april", "may", "june", "july", "august",
                                       "september", "october", "november", "december"], start=1)}


def _first_date(html):
    """The first match of the first date form (M/D/YYYY, YYYY-MM-DD, Month D, YYYY) found on the page."""
    import datetime as dt

    for pattern in (r"(\d{1,2})/(\d{1,2})/(\d{4})", r"(\d{4})-(\d{2})-(\d{2})", r"([A-Za-z]+) (\d{1,2}),? (\d{4})"):
        m = re.search(pattern, html or "")
        if not m:
            continue
        a, b, c = m.groups()
        try:
            if "/" in m.group(0):
                return dt.date(int(c), int(a), int(b))
            if "-" in m.group(0):
                return dt.date(int(a), int(b), int(c))
            month = MONTHS.get(a.lower())
            return dt.date(int(c), month, int(b)) if month else None
        except ValueError:
            return None
    return None


def course_index(pages):
    mentions = defaultdict(list)
    for page_id, url, html in pages:
        m = re.fullmatch(r"/tour/event/([^/]+)/?", path_of(url))
        if not m:
            continue
        date = _first_date(html)
        names = set()

        def walk(node):
            for c in node.children:
                if isinstance(c, Node):
                    if not any(isinstance(x, Node) for x in c.children):
                        t = c.text().strip()
                        if re.match(r"^Course:\s*\S", t):
                            names.add(t[len("Course:"):].strip())
                    walk(c)
        walk(parse(html))
        for name in names:
            mentions[name].append((m.group(1), date))
    out = []
    for name, hits in mentions.items():
        dates = [d for _, d in hits if d is not None]
        out.append((name, sorted({e for e, _ in hits}), min(dates) if dates else None, max(dates) if dates else None))
    return out


def event_divisions(pages):
    main = {"MPO", "MA1", "MA2", "MA3", "MA40", "MA50"}
    return sorted({(r[1], r[2]) for r in live_round_scores(pages) if r[3] == 1 and r[2] in main})


def event_results(pages_with_time):
    """pages rows (page_id, url, html, fetched_at); the newest fetch of each URL is read."""
    newest = {}
    for page_id, url, html, fetched in pages_with_time:
        if url not in newest or (fetched, page_id) > (newest[url][3], newest[url][0]):
            newest[url] = (page_id, url, html, fetched)
    order = ["", "/results", "/final-results", "/leaderboard"]
    status_words = ("status", "total players", "event complete")
    candidates = defaultdict(list)
    for page_id, url, html, _ in newest.values():
        m = re.fullmatch(r"/tour/event/([^/]+)(/(?:results|final-results|leaderboard))?/?", path_of(url))
        if not m:
            continue
        for t_index, table in enumerate(parse(html).find_all("table")):
            heads = [h or f"Col_{i}" for i, h in enumerate(_table_headers(table))]
            heads = [h if h not in heads[:i] else f"{h}_{i}" for i, h in enumerate(heads)]
            text = " ".join(heads).lower()
            if not any(w in text for w in ("place", "player", "pdga", "score", "rating", "name")):
                continue
            if any(w in text for w in status_words):
                continue
            rows = []
            for r_index, cells in enumerate(_data_rows(table)):
                values = [c.text().strip() for c in cells]
                if len(values) != len(heads) or any(w in " ".join(values).lower() for w in status_words):
                    continue
                rows.append((r_index, values))
            if rows:
                candidates[m.group(1)].append((order.index(m.group(2) or ""), t_index, page_id, url, heads, rows))
    out = []

    def num(cells, name):
        for h, v in cells.items():
            if h.lower() == name:
                v = re.sub(r"[\s,]", "", v)
                return int(v) if re.fullmatch(r"[+-]?\d+", v) else None
        return None

    for event_id, tables in candidates.items():
        _, t_index, page_id, url, heads, rows = min(tables, key=lambda t: (t[0], t[1]))
        for r_index, values in rows:
            cells = dict(zip(heads, values))
            out.append((event_id, page_id, url, t_index, r_index, cells, num(cells, "place"), num(cells, "score"),
                        num(cells, "rating"), num(cells, "total"), num(cells, "final")))
    return out


LEAF_TAGS = {"p", "div", "span", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6"}
DIVISION = re.compile(r"\b(MPO|FPO|MA[1-4]|FA[1-4]|MP[4-5]|FP[4-5]|MJ[1-8]|FJ[1-8])\b")


def _dates(html):
    import datetime as dt

    for pattern in (r"\d{1,2}/\d{1,2}/\d{4}", r"\d{4}-\d{2}-\d{2}", r"[A-Za-z]+ \d{1,2},? \d{4}"):
        found = re.findall(pattern, html or "")
        if found:
            break
    else:
        return None, None

    def parse_one(s):
        try:
            if "/" in s:
                m, d, y = s.split("/")
                return dt.date(int(y), int(m), int(d))
            if "-" in s:
                y, m, d = s.split("-")
                return dt.date(int(y), int(m), int(d))
            name, day, year = s.replace(",", "").split()
            month = MONTHS.get(name.lower())
            return dt.date(int(year), month, int(day)) if month and name[0].isupper() else None
        except ValueError:
            return None
    return (parse_one(found[0]) if found else None), (parse_one(found[1]) if len(found) > 1 else None)


def event_details(pages):
    out = []
    for page_id, url, html in pages:
        m = re.fullmatch(r"/tour/event/([^/]+)/?", path_of(url))
        if not m:
            continue
        doc = parse(html)
        leaves = []

        def walk(node):
            for c in node.children:
                if isinstance(c, Node):
                    if c.tag in LEAF_TAGS and not any(isinstance(x, Node) for x in c.children):
                        leaves.append(c.text().strip())
                    walk(c)
        walk(doc)
        h1, title = doc.find("h1"), doc.find("title")
        name = h1.text().strip() if h1 is not None else (title.text().strip() if title is not None else None)
        start, end = _dates(html)
        location = next((t for t in leaves if re.search(r"(?i)location|venue|address", t)), None)
        state = None
        if location is not None:
            s = re.search(r"([A-Z]{2})\s*$", location)
            state = s.group(1) if s else None
        divisions = sorted({c for t in leaves if re.search(r"(?i)div", t) for c in DIVISION.findall(t)})
        courses = list(dict.fromkeys(t for t in leaves if re.search(r"(?i)course|hole", t)))
        out.append((page_id, m.group(1), name, start, end, location, state, divisions, courses))
    return out
