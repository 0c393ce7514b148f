from chainstat.functions import (
    cardinal_direction, distance_meters, hole_result, layout_type, play_order, score_display, sentence_case,
    split_first, split_second,
)


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_compass_sectors(spark):
    got = one_col(spark, [(22.4,), (22.5,), (337.5,), (360.0,), (361.0,), (None,), (-1.0,)], "d double",
                  cardinal_direction("d", 8))
    assert got == ["N", "NE", "N", "N", None, None, None]
    assert one_col(spark, [(44.9,), (45.0,), (11.25,)], "d double", cardinal_direction("d", 4)) == ["N", "E", "N"]
    assert one_col(spark, [(11.25,), (33.75,)], "d double", cardinal_direction("d", 16)) == ["NNE", "NE"]


def test_compass_rejects_bad_precision():
    import pytest
    with pytest.raises(ValueError):
        cardinal_direction("d", 5)


def test_layout_types(spark):
    names = [("Blue to Gold",), ("Hundred Acres",), ("Front 9",), (None,), ("OG Long",), ("The OG",),
             ("Original",), ("18 holes",), ("custom",), ("xyz",), ("Pro tees",)]
    got = one_col(spark, names, "n string", layout_type("n"))
    assert got == ["Blue to Gold", "Red", "Front 9", "Other", "Long", "Original", "Original", "Main", "Custom",
                   "Other", "Pro"]


def test_hole_results_and_display(spark):
    rows = [(1, 3), (7, 3), (8, 3), (2, 3), (3, 3), (4, 3), (1, 5), (None, 3)]
    got = one_col(spark, rows, "s int, p int", hole_result("s", "p"))
    assert got == ["Ace", "Quadruple Bogey+", None, "Birdie", "Par", "Bogey", "Ace", None]
    assert one_col(spark, [(0,), (3,), (-2,), (None,)], "x int", score_display("x")) == ["E", "+3", "-2", None]


def test_play_order(spark):
    rows = [(10, 10, 18), (9, 10, 18), (1, 1, 3), (5, 1, 0)]
    assert one_col(spark, rows, "h int, s int, n int", play_order("h", "s", "n")) == [1, 18, 1, None]


def test_names(spark):
    rows = [("very-hard",), ("EASY",), (None,)]
    assert one_col(spark, rows, "s string", sentence_case("s", dash_to_space=True)) == ["Very hard", "Easy", None]
    names = [("Ana Delacroix",), ("Léa",), (" Tatum",)]
    assert one_col(spark, names, "s string", split_first("s")) == ["Ana", "Léa", ""]
    assert one_col(spark, names, "s string", split_second("s")) == ["Delacroix", None, "Tatum"]


def test_haversine_one_degree_of_latitude(spark):
    got = one_col(spark, [(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double",
                  distance_meters("a", "b", "c", "d"))[0]
    assert abs(got - 111194.93) < 0.1


def test_surrogate_key_is_null_safe(spark):
    from chainstat.functions import surrogate_key

    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and len(keys[0]) == 32


def test_localize_and_date_parts(spark):
    import datetime as dt

    from chainstat.functions import date_parts, localize

    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 14, 0),)], "ts timestamp_ntz")
    r = df.select(localize("ts", "America/New_York").alias("local"),
                  localize(localize("ts", "America/New_York"), "America/New_York", to_local=False).alias("back"),
                  *date_parts("ts")).first()
    assert r.local == dt.datetime(2024, 6, 1, 10, 0) and r.back == dt.datetime(2024, 6, 1, 14, 0)
    assert (r.date_formatted, r.year, r.month, r.day) == ("Jun 1, 2024", 2024, 6, 1)


def test_open_ended_results_name_every_score_past_four(spark):
    from chainstat.functions import hole_result

    df = spark.createDataFrame([(9, 3), (7, 3), (1, 3)], "s int, p int")
    closed = [r.x for r in df.select(hole_result("s", "p").alias("x")).collect()]
    opened = [r.x for r in df.select(hole_result("s", "p", open_ended=True).alias("x")).collect()]
    assert closed == [None, "Quadruple Bogey+", "Ace"]
    assert opened == ["Quadruple Bogey+", "Quadruple Bogey+", "Ace"]
