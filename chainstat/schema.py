"""Typed schema of a scorecard document as stored in the raw table.

Every field is nullable. Numbers that may arrive with a fraction are DOUBLE.
Dog-leg points are kept as raw JSON text; only their count is used.
"""

DOC_SCHEMA = """
objectId STRING, courseId STRING, courseName STRING, layoutId STRING, layoutName STRING,
startDate STRUCT<iso: STRING>, endDate STRUCT<iso: STRING>,
playFormat STRING, startingHoleIndex INT,
stepCount INT, floorsAscended INT, floorsDescended INT, distance DOUBLE,
difficulty STRING, customName STRING, notes STRING, version INT,
usesValidSmartLayout BOOLEAN, isFinished BOOLEAN, isSimpleScoring BOOLEAN,
isPublic BOOLEAN, isDeleted BOOLEAN,
createdAt STRING, updatedAt STRING,
createdBy STRUCT<objectId: STRING>, users ARRAY<STRUCT<objectId: STRING>>,
weather STRUCT<temperature: DOUBLE, humidity: DOUBLE, cloudCoverPercent: DOUBLE,
               wind: STRUCT<direction: DOUBLE, speed: DOUBLE>>,
holes ARRAY<STRUCT<
  holeId: STRING, name: STRING, par: INT, distance: DOUBLE, customDistance: DOUBLE,
  teePosition: STRUCT<teePositionId: STRING, status: STRING, latitude: DOUBLE, longitude: DOUBLE,
                      teeType: STRUCT<teeType: STRING>>,
  teePad: STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
  targetPosition: STRUCT<targetPositionId: STRING, status: STRING, latitude: DOUBLE, longitude: DOUBLE,
                         targetType: STRUCT<type: STRING,
                                            basketModel: STRUCT<name: STRING, manufacturer: STRING>>>,
  basket: STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
  doglegs: ARRAY<STRING>>>,
entries ARRAY<STRUCT<
  objectId: STRING, createdAt: STRING, updatedAt: STRING,
  includeInHandicaps: BOOLEAN, includeInProfile: BOOLEAN, startingScore: INT, roundRating: DOUBLE,
  players: ARRAY<STRUCT<objectId: STRING, name: STRING, isDeleted: BOOLEAN,
                        createdAt: STRING, updatedAt: STRING>>,
  users: ARRAY<STRUCT<objectId: STRING, fullName: STRING, name: STRING, username: STRING,
                      createdAt: STRING, updatedAt: STRING>>,
  holeScores: ARRAY<STRUCT<strokes: INT, changeVersion: INT,
                           holeThrows: ARRAY<STRUCT<landingZone: STRING, distance: DOUBLE>>>>>>
"""

# Document fields in which per-account copies of one card may differ.
COPY_FIELDS = ("stepCount", "floorsAscended", "floorsDescended", "distance", "notes")

RAW_COLUMNS = ("raw_data", "user_name", "file_name", "loaded_at")
