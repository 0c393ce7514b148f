import random

from chainstat.llm.decontamination import ItemIndex, best_match, drop_leaks, find_leaks


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("ab c") for _ in range(rng.randint(1, n))) for n in (90, 120))
        letters = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in set(pattern)}
        assert best_match(letters, len(pattern), text)[0] == _distance(pattern, text)


def test_width_of_white_space_is_no_edit():
    code = "def sums(rows):\n    out = []\n    for row in rows:\n        if row:\n            for x in row:\n                if x > 0:\n                    out.append(x)\n    return out"
    index = ItemIndex([(1, code)])
    for before, after in (("", ""), ("\n\n  See  this:\n\n\n", "\n\n\nand   more"), ("   ", " ")):
        assert index.leaks(before + code + after) == {1: (0, len(before + code))}
    assert index.leaks("It  says " + " ".join(code.split()) + "  twice") == {1: (0, 9 + len(" ".join(code.split())))}


def test_leaks_within_the_budget_are_found(spark):
    rng = random.Random(1)
    sentence = lambda n: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, sentence(30)) for i in range(20)] + [(20, "short one"), (21, None), (22, sentence(1000)), (None, sentence(20)), (3, "")]
    docs, expected = [], set()
    for i in range(200):
        text = sentence(60)
        if i % 4 == 0:
            item_id, passage = items[i // 4 % 20]
            letters = list(passage.upper() if i % 8 else passage.replace(" ", "\n"))
            for _ in range(rng.randint(0, len(passage) // 16 - 1)):
                at = rng.randrange(len(letters))
                letters[at:at + 1] = rng.choice([[], ["#"], ["#", letters[at]]])
            text = text[:100] + "".join(letters) + text[100:]
            expected.add((i, item_id))
        docs.append((i, text, "x"))
    docs += [(900, items[22][1], "x"), (None, items[5][1], "x"), (901, None, "x"), (902, "", "x"), (903, "short one", "x"), (904, items[6][1], "x"), (904, items[6][1], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()), key=str)
    assert got == sorted([*expected, (900, 22), (None, 5), (904, 6), (904, 6)], key=str)
    kept = drop_leaks(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in got}
    assert find_leaks(frame, benchmark.limit(0)).count() == 0 and drop_leaks(frame.limit(0), benchmark).count() == 0
