"""Staging layer: parse raw documents once, deduplicate cards, flatten arrays.

The deduplicated card table keeps each card's holes and entries as arrays. Every
per-hole, per-entry and per-throw table below is an ``explode`` of one card row,
so none of them needs a shuffle or a join on (card, hole number): the hole an
entry's score refers to is found by array position inside the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.functions import bearing_degrees, cardinal_direction, distance_meters, iso_utc, split_first, split_second
from chainstat.schema import COPY_FIELDS, DOC_SCHEMA

JSON_OBJECT = r"^\s*\{"


def parse_documents(raw: DataFrame) -> DataFrame:
    """Rows of the raw table whose text is one JSON object, and nothing else, with a non-null objectId.

    Adds ``doc`` (the typed document) and ``scorecard_id``; repeats are kept.
    """
    # Read as the first of two elements, a text that goes on after its object is invalid or has another
    # number of elements. The optimizer doesn't copy a generator's output into the filter, so each row is parsed once.
    pair = F.from_json(F.concat(F.lit("["), F.col("raw_data"), F.lit(",null]")), f"array<struct<{DOC_SCHEMA}>>")
    parsed = raw.where(F.col("raw_data").rlike(JSON_OBJECT)).select("*", F.explode(F.array(pair)).alias("_pair"))
    return (parsed.where((F.size("_pair") == 2) & F.col("_pair")[0]["objectId"].isNotNull())
            .withColumn("doc", F.col("_pair")[0]).drop("_pair")
            .withColumn("scorecard_id", F.col("doc.objectId")))


def _header(doc: str = "doc") -> list[Column]:
    def d(field: str) -> Column:
        return F.col(f"{doc}.{field}")

    return [
        d("objectId").alias("scorecard_id"),
        d("courseId").alias("course_id"),
        F.trim(d("courseName")).alias("course_name"),
        d("layoutId").alias("layout_id"),
        F.trim(d("layoutName")).alias("layout_name"),
        F.concat(d("courseName"), F.lit(" - "), d("layoutName")).alias("layout_full_name"),
        iso_utc(d("startDate.iso")).alias("start_date"),
        iso_utc(d("endDate.iso")).alias("end_date"),
        d("playFormat").alias("play_format"),
        d("startingHoleIndex").alias("starting_hole_index"),
        d("stepCount").alias("step_count"),
        d("floorsAscended").alias("floors_ascended"),
        d("floorsDescended").alias("floors_descended"),
        d("distance").alias("total_distance"),
        d("difficulty").alias("difficulty"),
        d("customName").alias("custom_name"),
        d("notes").alias("notes"),
        d("version").alias("version"),
        d("usesValidSmartLayout").alias("uses_valid_smart_layout"),
        d("isFinished").alias("is_finished"),
        d("isSimpleScoring").alias("is_simple_scoring"),
        F.coalesce(d("isPublic"), F.lit(True)).alias("is_public"),
        F.coalesce(d("isDeleted"), F.lit(False)).alias("is_deleted"),
        d("createdBy.objectId").alias("created_by_user_id"),
        F.when(d("holes").isNotNull(), F.size(d("holes"))).alias("hole_count"),
        iso_utc(d("createdAt")).alias("created_at"),
        iso_utc(d("updatedAt")).alias("updated_at"),
    ]


PARSED_COLUMNS = [
    "scorecard_id", "course_id", "course_name", "layout_id", "layout_name", "layout_full_name",
    "start_date", "end_date", "play_format", "starting_hole_index", "step_count", "floors_ascended",
    "floors_descended", "total_distance", "difficulty", "custom_name", "notes", "version", "is_finished",
    "is_public", "is_deleted", "created_by_user_id", "hole_count", "created_at", "updated_at",
    "user_name", "loaded_at",
]


def parse_scorecards(raw: DataFrame) -> DataFrame:
    """Typed header fields of every parseable document, one row per raw row."""
    return parse_documents(raw).select(*_header(), "user_name", "loaded_at").select(*PARSED_COLUMNS)


def _version_hash(**fields: Column) -> Column:
    """A version string that is equal exactly when every named field is equal."""
    return F.md5(F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()])))


def _hole_fields(h: Column, i: Column) -> Column:
    """Per-hole attributes, with fallback coordinates."""
    tee, pad = h["teePosition"], h["teePad"]
    tgt, bsk = h["targetPosition"], h["basket"]
    return F.struct(
        (i + 1).alias("hole_number"),
        h["holeId"].alias("hole_id"),
        h["name"].alias("hole_name"),
        h["par"].alias("hole_par"),
        h["distance"].alias("hole_distance"),
        h["customDistance"].alias("hole_distance_custom"),
        tee["teePositionId"].alias("tee_position_id"),
        tee["status"].alias("tee_status"),
        tee["teeType"]["teeType"].alias("tee_type"),
        F.coalesce(tee["latitude"], pad["latitude"]).alias("tee_latitude"),
        F.coalesce(tee["longitude"], pad["longitude"]).alias("tee_longitude"),
        tgt["targetPositionId"].alias("target_position_id"),
        tgt["status"].alias("target_status"),
        tgt["targetType"]["type"].alias("target_type"),
        tgt["targetType"]["basketModel"]["name"].alias("basket_type"),
        tgt["targetType"]["basketModel"]["manufacturer"].alias("basket_manufacturer"),
        F.coalesce(tgt["latitude"], bsk["latitude"]).alias("target_latitude"),
        F.coalesce(tgt["longitude"], bsk["longitude"]).alias("target_longitude"),
        F.when(h["doglegs"].isNotNull(), F.size(h["doglegs"])).alias("dogleg_count"),
    )


HOLE_FIELDS = ["hole_number", "hole_id", "hole_name", "hole_par", "hole_distance", "hole_distance_custom", "tee_position_id", "tee_status",
               "tee_type", "tee_latitude", "tee_longitude", "target_position_id", "target_status", "target_type", "basket_type",
               "basket_manufacturer", "target_latitude", "target_longitude", "hole_direction", "dogleg_count"]


def _with_versions(h: Column) -> Column:
    """A hole with its version hashes."""
    course_id, course_name = F.col("course_id"), F.col("course_name")
    tee_fields = dict(course_id=course_id, id=h["tee_position_id"], status=h["tee_status"],
                      lat=h["tee_latitude"], lon=h["tee_longitude"], type=h["tee_type"])
    tgt_fields = dict(course_id=course_id, id=h["target_position_id"], status=h["target_status"],
                      lat=h["target_latitude"], lon=h["target_longitude"], type=h["target_type"],
                      model=h["basket_type"], maker=h["basket_manufacturer"])
    hole_fields = dict(course_id=course_id, course_name=course_name, hole_id=h["hole_id"],
                       name=h["hole_name"], number=h["hole_number"], par=h["hole_par"], distance=F.round(h["hole_distance"]),
                       tee=F.struct(*[c.alias(k) for k, c in tee_fields.items() if k != "course_id"]),
                       target=F.struct(*[c.alias(k) for k, c in tgt_fields.items() if k != "course_id"]),
                       direction=h["hole_direction"], doglegs=h["dogleg_count"])
    return F.struct(*[h[name].alias(name) for name in HOLE_FIELDS],
                    _version_hash(**hole_fields).alias("hole_version"),
                    _version_hash(**tee_fields).alias("tee_version"),
                    _version_hash(**tgt_fields).alias("target_version"))


def hole_array(holes: Column) -> Column:
    """The holes of a card with fallback coordinates, direction and version hashes.

    Each pass reads finished fields of the one before: an expression that stands in several places of a lambda is
    computed in each of them, and the bearing and the direction stand in many.
    """
    fields = F.transform(holes, _hole_fields)
    placed = F.transform(fields, lambda h: F.struct(h.alias("h"), bearing_degrees(
        h["tee_latitude"], h["tee_longitude"], h["target_latitude"], h["target_longitude"]).alias("bearing")))
    pointed = F.transform(placed, lambda p: F.struct(*[
        (cardinal_direction(p["bearing"], 8) if name == "hole_direction" else p["h"][name]).alias(name) for name in HOLE_FIELDS]))
    return F.transform(pointed, _with_versions)


GROUP_TOTALS = {"g_steps": (F.max, "doc.stepCount"), "g_up": (F.max, "doc.floorsAscended"), "g_down": (F.max, "doc.floorsDescended"),
                "g_distance": (F.max, "doc.distance"), "g_notes": (F.max, "doc.notes"),
                "g_loaded": (F.min, "loaded_at"), "g_last_loaded": (F.max, "loaded_at")}


def _text_groups(raw: DataFrame) -> DataFrame:
    """The groups of ``copy_groups`` with their document as JSON text, its update time and its version.

    Text takes less room than the typed document, in the shuffle and where groups are sorted. Documents are shuffled once, by card:
    the choice among a card's groups needs no other shuffle, and scans pass documents on without sorting them.
    """
    content = F.to_json(F.col("doc").dropFields(*COPY_FIELDS))
    docs = parse_documents(raw).select(
        "scorecard_id", content.alias("content"), iso_utc(F.col("doc.updatedAt")).alias("updated_at"), F.col("doc.version").alias("version"),
        *[F.col(field).alias(name) for name, (_, field) in GROUP_TOTALS.items()]).repartition("scorecard_id")
    return docs.groupBy("scorecard_id", F.sha2("content", 256).alias("copy_fp")).agg(
        *[F.any_value(c).alias(c) for c in ("content", "updated_at", "version")],
        *[total(name).alias(name) for name, (total, _) in GROUP_TOTALS.items()])


def _typed(groups: DataFrame) -> DataFrame:
    """Groups with their text as the typed document ``doc``, which is parsed once for all of its fields."""
    doc = F.explode(F.array(F.from_json("content", DOC_SCHEMA)))
    return (groups.select("scorecard_id", "copy_fp", doc.alias("doc"), *GROUP_TOTALS)
            .withColumn("doc", F.col("doc").dropFields(*COPY_FIELDS)))


def copy_groups(raw: DataFrame) -> DataFrame:
    """One row per card and group of copies that agree on every field except step count, floors, distance and notes.

    The group has the greatest of those fields and its first and last load time.
    """
    return _typed(_text_groups(raw))


def merge_copy_groups(groups: DataFrame) -> DataFrame:
    """Groups found in several batches of loads, each brought together."""
    return groups.repartition("scorecard_id").groupBy("scorecard_id", "copy_fp").agg(
        F.any_value("doc").alias("doc"), *[total(name).alias(name) for name, (total, _) in GROUP_TOTALS.items()])


def dedupe_cards(raw: DataFrame, keep: str = "first") -> DataFrame:
    """One row per scorecard id, with its enriched hole array and raw entry array, from the rows of the raw table.

    Of a card's groups only the chosen one is turned back into a typed document.
    """
    return _cards(_typed(_chosen(_text_groups(raw), keep, F.col("updated_at"), F.col("version"))))


def choose_cards(df: DataFrame, keep: str = "first") -> DataFrame:
    """One row per scorecard id from its copy groups."""
    return _cards(_chosen(df, keep, iso_utc(F.col("doc.updatedAt")), F.col("doc.version")))


def _chosen(df: DataFrame, keep: str, updated: Column, version: Column) -> DataFrame:
    """One copy group per scorecard id.

    ``keep='first'`` keeps the group loaded first (later edits never replace the first load); ``keep='last'``
    keeps the latest-updated group; ``keep='latest_load'`` the group loaded last. The choice is a window over the
    few groups of each card.
    """
    if keep not in ("first", "last", "latest_load"):
        raise ValueError("keep must be 'first', 'last' or 'latest_load'")
    newest = [updated.desc_nulls_last(), version.desc_nulls_last()]
    order = {"first": [F.col("g_loaded").asc(), *newest], "last": [*newest, F.col("g_loaded").asc()],
             "latest_load": [F.col("g_last_loaded").desc(), *newest]}[keep]
    pick = Window.partitionBy("scorecard_id").orderBy(*order, F.col("copy_fp"))
    return df.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)


def _cards(best: DataFrame) -> DataFrame:
    """The cards of the chosen copy groups."""
    merged = best.withColumn(
        "doc", F.col("doc").withField("stepCount", F.col("g_steps"))
        .withField("floorsAscended", F.col("g_up")).withField("floorsDescended", F.col("g_down"))
        .withField("distance", F.col("g_distance")).withField("notes", F.col("g_notes")))
    header = merged.select(*_header(), F.col("g_loaded").alias("loaded_at"),
                           F.col("doc.weather").alias("weather"),
                           F.transform(F.col("doc.users"), lambda u: u["objectId"]).alias("user_ids"),
                           F.col("doc.holes").alias("_holes"),
                           F.col("doc.entries").alias("entries"))
    keyed = header.select(
        "*",
        F.coalesce(F.col("course_id"), F.col("course_name")).alias("course_key"),
    ).withColumn(
        "layout_key",
        F.when(F.col("course_key").isNotNull(), F.coalesce(F.col("layout_id"), F.col("layout_full_name"))))
    return keyed.withColumn("holes", hole_array(F.col("_holes"))).drop("_holes")


DEDUPED_COLUMNS = [
    "scorecard_id", "version", "updated_at", "step_count", "floors_ascended", "floors_descended",
    "total_distance", "notes", "loaded_at", "course_id", "layout_id", "start_date", "is_finished", "is_deleted",
]

COURSE_HOLE_COLUMNS = [
    "scorecard_id", "hole_number", "course_id", "layout_id", "hole_id", "hole_name", "hole_par",
    "hole_distance", "tee_position_id", "tee_status", "tee_type", "tee_latitude", "tee_longitude",
    "target_position_id", "target_status", "target_type", "basket_type", "basket_manufacturer",
    "target_latitude", "target_longitude", "hole_direction", "dogleg_count", "hole_version",
    "tee_version", "target_version",
]


def course_holes(cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per hole of every card, numbered by position (1-based)."""
    return (cards.select("scorecard_id", "course_id", "layout_id", *extra, F.inline("holes"))
            .select(*COURSE_HOLE_COLUMNS, *extra))


HOLE_USE_KEYS = ["course_id", "hole_version", "tee_version", "target_version", "hole_id", "hole_name", "hole_number", "hole_par", "hole_metres",
                 "hole_direction", "dogleg_count", "tee_position_id", "tee_status", "tee_type", "tee_latitude", "tee_longitude",
                 "target_position_id", "target_status", "target_type", "basket_type", "basket_manufacturer", "target_latitude", "target_longitude"]


def hole_uses(cards: DataFrame) -> DataFrame:
    """One row per hole version with its attributes, the time it was in use and the cards that have it, its tee and its target.

    A tee or target that several holes of a card share counts at the first of them, so sums over
    hole versions are numbers of cards, and no later step has to tell the cards apart.
    """
    def first_on_card(version: str) -> Column:
        return F.count_if(F.array_position(f"_{version}s", F.col(version)) == F.col("hole_number"))

    rows = cards.select("course_id", "created_at", "start_date", *[F.col(f"holes.{v}").alias(f"_{v}s") for v in ("tee_version", "target_version")],
                        F.inline("holes"))
    return (rows.withColumn("hole_metres", F.round("hole_distance")).groupBy(*HOLE_USE_KEYS)
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"), F.max("start_date").alias("start_date"),
                 F.count("*").alias("hole_cards"), first_on_card("tee_version").alias("tee_cards"), first_on_card("target_version").alias("target_cards")))


def entry_rows(cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of every card, with the entry struct as ``e``."""
    return cards.select("scorecard_id", *extra, F.explode("entries").alias("e"))


def _ids(arr: Column) -> Column:
    return F.coalesce(F.transform(arr, lambda p: p["objectId"]), F.array().cast("array<string>"))


def round_entries(cards: DataFrame) -> DataFrame:
    e = F.col("e")
    players = F.coalesce(F.size(e["players"]), F.lit(0))
    users = F.coalesce(F.size(e["users"]), F.lit(0))
    return entry_rows(cards).select(
        "scorecard_id",
        e["objectId"].alias("entry_id"),
        iso_utc(e["createdAt"]).alias("created_at"),
        iso_utc(e["updatedAt"]).alias("updated_at"),
        e["includeInHandicaps"].alias("include_in_handicaps"),
        e["includeInProfile"].alias("include_in_profile"),
        e["startingScore"].alias("starting_score"),
        e["roundRating"].alias("round_rating"),
        (F.when(e["players"].isNotNull(), players).otherwise(0)
         + F.when(e["users"].isNotNull(), users).otherwise(0)).alias("player_count"),
        F.when(e["holeScores"].isNotNull(), F.size(e["holeScores"])).alias("hole_count"),
    )


def hole_scores(cards: DataFrame) -> DataFrame:
    return (entry_rows(cards)
            .select("scorecard_id", F.col("e.objectId").alias("entry_id"),
                    F.posexplode("e.holeScores").alias("pos", "hs"))
            .select("scorecard_id", "entry_id", (F.col("pos") + 1).alias("hole_number"),
                    F.col("hs.strokes").alias("strokes"), F.col("hs.changeVersion").alias("change_version"),
                    F.when(F.col("hs.holeThrows").isNotNull(), F.size("hs.holeThrows")).alias("throw_count")))


def participant_array(e: Column) -> Column:
    """Guests then accounts of an entry as one array of participant structs."""
    guests = F.transform(F.coalesce(e["players"], F.array()), lambda p: F.struct(
        p["objectId"].alias("player_id"), F.lit(False).alias("is_account"),
        F.lit(None).cast("string").alias("full_name"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        p["name"].alias("display_name"), F.lit(None).cast("string").alias("username"),
        p["isDeleted"].alias("is_deleted")))
    accounts = F.transform(F.coalesce(e["users"], F.array()), lambda u: F.struct(
        u["objectId"].alias("player_id"), F.lit(True).alias("is_account"),
        F.coalesce(u["fullName"], u["name"]).alias("full_name"),
        split_first(F.coalesce(u["fullName"], u["name"])).alias("first_name"),
        split_second(F.coalesce(u["fullName"], u["name"])).alias("last_name"),
        u["name"].alias("display_name"), u["username"].alias("username"),
        F.lit(False).alias("is_deleted")))
    return F.concat(guests, accounts)


PARTICIPANT_COLUMNS = ["scorecard_id", "entry_id", "player_id", "is_account", "full_name", "first_name",
                       "last_name", "display_name", "username", "is_deleted"]


def participants(cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Guests and accounts of every entry that has a holeScores array."""
    rows = entry_rows(cards, extra).where(F.col("e.holeScores").isNotNull())
    return (rows.select("scorecard_id", *extra, F.col("e.objectId").alias("entry_id"),
                        F.col("e.updatedAt").alias("_entry_updated"),
                        F.explode(participant_array(F.col("e"))).alias("p"))
            .where(F.col("p.player_id").isNotNull())
            .select("scorecard_id", "entry_id", "p.*", *extra,
                    iso_utc(F.col("_entry_updated")).alias("entry_updated_at")))


def scorecard_entries(cards: DataFrame) -> DataFrame:
    """Entry x hole x participant fan-out, keeping entries without scores or players."""
    e = F.col("e")
    ids = F.concat(_ids(e["players"]), _ids(e["users"]))
    return (entry_rows(cards)
            .select("scorecard_id", e["objectId"].alias("entry_id"), ids.alias("ids"),
                    F.posexplode_outer(e["holeScores"]).alias("pos", "hs"))
            .select("scorecard_id", "entry_id", (F.col("pos") + 1).alias("hole_number"),
                    F.col("hs.strokes").alias("hole_strokes"), F.explode_outer("ids").alias("player_id")))


def throws(cards: DataFrame) -> DataFrame:
    """One row per recorded throw (never repeated per team member)."""
    return (entry_rows(cards)
            .select("scorecard_id", F.col("e.objectId").alias("entry_id"),
                    F.posexplode("e.holeScores").alias("hpos", "hs"))
            .select("scorecard_id", "entry_id", (F.col("hpos") + 1).alias("hole_number"),
                    F.posexplode("hs.holeThrows").alias("tpos", "t"))
            .select("scorecard_id", "entry_id", "hole_number", (F.col("tpos") + 1).alias("throw_number"),
                    F.col("t.landingZone").alias("landing_zone"), F.col("t.distance").alias("throw_distance")))


def hole_geometry(holes: DataFrame) -> DataFrame:
    """Great-circle length and compass direction of every distinct hole version."""

    v = holes.select("hole_version", "tee_latitude", "tee_longitude", "target_latitude",
                     "target_longitude").dropDuplicates(["hole_version"])
    coords = ["tee_latitude", "tee_longitude", "target_latitude", "target_longitude"]
    complete = F.col(coords[0]).isNotNull()
    for c in coords[1:]:
        complete = complete & F.col(c).isNotNull()
    dist = distance_meters(*coords)
    bearing = bearing_degrees(*coords)
    return v.select("hole_version",
                    F.when(complete, dist).alias("distance_m"),
                    F.when(complete, dist * F.lit(3.28084)).alias("distance_ft"),
                    F.when(complete, bearing).alias("bearing"),
                    F.when(complete, cardinal_direction(bearing, 4)).alias("direction_4"),
                    F.when(complete, cardinal_direction(bearing, 8)).alias("direction_8"),
                    F.when(complete, cardinal_direction(bearing, 16)).alias("direction_16"))
