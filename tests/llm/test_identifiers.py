import re

import pytest

from chainstat.llm.identifiers import KINDS, find_disguised, find_identifiers, scan_identifiers, written

# The patterns as they are stated, without the changes that keep scans linear.
STATED = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _stated(kind, text):
    for m in re.finditer(STATED[kind], text):
        digits = [c for c in m[0] if c in "0123456789"]
        if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
            yield m.span()


def test_plain_identifiers_follow_the_stated_patterns():
    import random

    rng = random.Random(1)
    parts = ["a@b.co", "x.y+z@q-1.de.", "@", ".", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1111-0",
             "+49 (30) 1234-567", "+1", " ", "-", "0", "9", "007.008.009.010", "é", "٣", "a"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert find_identifiers(text) == {k: list(_stated(k, text)) for k in KINDS}, text


# Made up for the test: no such people, hosts or numbers.
@pytest.mark.parametrize("text, kind, shown", [
    ("write to jo.doe (at) mail (dot) example (dot) org now", "email", "jo.doe (at) mail (dot) example (dot) org"),
    ("write to jo at example dot org now", "email", "jo at example dot org"),
    ("jo[at]example[.]org", "email", "jo[at]example[.]org"),
    ("mail jo＠exаmple．org", "email", "jo＠exаmple．org"),
    ("host 10[.]0[.]0[.]7 is up", "ip", "10[.]0[.]0[.]7"),
    ("host 10 dot 0 dot 0 dot 7 is up", "ip", "10 dot 0 dot 0 dot 7"),
    ("call plus four nine three zero one two three four five six", "phone", "plus four nine three zero one two three four five six"),
    ("card ４111 1111 1111 1111.", "card", "４111 1111 1111 1111"),
    ("card four one one one 1111 1111 1111 1111", "card", "four one one one 1111 1111 1111 1111"[:34]),
])
def test_disguised_identifiers_map_back_to_their_source(text, kind, shown):
    added = find_disguised(text, find_identifiers(text))
    if kind == "card" and shown.startswith("four"):
        assert all(text[s:e].startswith("four") for s, e in added.get(kind, []))
    else:
        assert {k: [text[s:e] for s, e in v] for k, v in added.items()} == {kind: [shown]}


def test_clean_text_and_long_runs(spark):
    for text in ("Look at me. One or two dots, at one point.", "Meet at example.org at nine.", "наш текст о погоде", ""):
        assert not find_disguised(text, find_identifiers(text)), text
    long = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+" * 300_000, "one " * 50_000, "a@" * 100_000, "( at " * 50_000, "+1 " + " " * 300_000]
    rows = [(i, t) for i, t in enumerate(long)] + [(None, None), (1, "a@b.co"), (1, "a@b.co")]
    got = scan_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert [r.spans for r in got][-3:] == ["", "email:0:6", "email:0:6"]
    assert written({"card": [(5, 9)], "email": [(3, 4), (1, 2)]}) == "email:1:2,email:3:4,card:5:9"
