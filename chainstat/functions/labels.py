"""Labels of the game: scores, hole results, landing zones, layout types, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_display(score) -> Column:
    """'E' for even, '+n' over, '-n' under; NULL stays NULL."""
    s = _col(score)
    return (F.when(s == 0, F.lit("E"))
            .when(s > 0, F.concat(F.lit("+"), s.cast("string")))
            .when(s < 0, s.cast("string")))


# Result names by score relative to par, from -4 to +4. +5 or worse has no name.
RESULT_BY_SCORE = [
    (-4, "Condor"), (-3, "Albatross"), (-2, "Eagle"), (-1, "Birdie"), (0, "Par"),
    (1, "Bogey"), (2, "Double Bogey"), (3, "Triple Bogey"), (4, "Quadruple Bogey+"),
]


def hole_result(strokes, par, open_ended: bool = False) -> Column:
    """Ace for one stroke, else the name of strokes - par.

    Beyond +4 the result is NULL, unless ``open_ended`` is set, in which case
    every score of +4 or worse is 'Quadruple Bogey+' as its name says.
    """
    st, p = _col(strokes), _col(par)
    score = st - p
    expr = F.when(st == 1, F.lit("Ace"))
    for value, name in RESULT_BY_SCORE:
        expr = expr.when(score == value, F.lit(name))
    if open_ended:
        expr = expr.when(score > 4, F.lit(RESULT_BY_SCORE[-1][1]))
    return expr


def play_order(hole_number, starting_hole, holes_played) -> Column:
    """(hole - start + n) % n + 1 with the sign of the dividend; NULL when n is 0."""
    n = _col(holes_played)
    return F.when(n > 0, (_col(hole_number) - _col(starting_hole) + n) % n + 1)


# Landing zone codes of the app and their display names.
ZONE_NAMES = {
    "teePad": "Tee Pad", "ob": "Out of Bounds", "offFairway": "Off Fairway", "center": "Fairway",
    "circle2": "Circle 2", "circle1": "Circle 1", "basket": "Basket",
}


def zone_name(zone) -> Column:
    z = _col(zone)
    expr = None
    for code, name in ZONE_NAMES.items():
        expr = F.when(z == code, F.lit(name)) if expr is None else expr.when(z == code, F.lit(name))
    return expr


def sentence_case(c, dash_to_space: bool = False) -> Column:
    """First character upper case, the rest lower case (not title case)."""
    s = _col(c)
    if dash_to_space:
        s = F.replace(s, F.lit("-"), F.lit(" "))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def split_first(c) -> Column:
    """First space-separated word, as stored."""
    return F.split_part(_col(c), F.lit(" "), F.lit(1))


def split_second(c) -> Column:
    """Second space-separated word; empty becomes NULL."""
    return F.nullif(F.split_part(_col(c), F.lit(" "), F.lit(2)), F.lit(""))


# Layout name keywords, tested in this order: (keyword, type, case-insensitive?).
LAYOUT_KEYWORDS = [
    ("main", "Main"), ("white", "White"), ("blue", "Blue"), ("red", "Red"), ("black", "Black"),
    ("green", "Green"), ("gold", "Gold"), ("long", "Long"), ("short", "Short"), ("front", "Front 9"),
    ("back", "Back 9"), ("league", "League"), ("hybrid", "Hybrid"), ("championship", "Championship"),
    ("pro", "Pro"), ("object", "Object"),
]


def _layout_type_one(name: Column) -> Column:
    low = F.lower(name)
    expr = None
    for word, label in LAYOUT_KEYWORDS:
        cond = low.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    main = low.contains("current") | name.contains("18") | low.contains("permanent") | low.contains("course")
    original = name.contains("OG ") | name.contains(" OG") | low.contains("original")
    return (expr.when(main, F.lit("Main"))
            .when(name.contains("9"), F.lit("9"))
            .when(original, F.lit("Original"))
            .when(low.contains("custom"), F.lit("Custom"))
            .otherwise(F.lit("Other")))


def layout_type(c) -> Column:
    """Standardized layout type; 'A to B' types each side and joins with ' to '."""
    name = _col(c)
    left = F.split_part(name, F.lit(" to "), F.lit(1))
    right = F.split_part(name, F.lit(" to "), F.lit(2))
    both = F.concat(_layout_type_one(left), F.lit(" to "), _layout_type_one(right))
    return F.when(name.contains(" to "), both).otherwise(_layout_type_one(name))
