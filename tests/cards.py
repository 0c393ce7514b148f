"""Builders of made-up scorecard documents and raw rows for tests.

Every id, name and coordinate here is invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

BASE_LAT, BASE_LON = 40.0, -75.0


def hole(number: int, par: int = 3, hole_id: str | None = None, tee_id: str | None = None,
         target_id: str | None = None, lat: float | None = None, lon: float | None = None,
         length_deg: float = 0.001, distance: float = 100.0, doglegs=None):
    lat = BASE_LAT + number * 0.01 if lat is None else lat
    lon = BASE_LON if lon is None else lon
    return {
        "holeId": hole_id if hole_id is not None else f"h{number}", "name": str(number), "par": par,
        "distance": distance, "customDistance": None,
        "teePosition": {"teePositionId": tee_id or f"t{number}", "status": "active", "latitude": lat,
                        "longitude": lon, "teeType": {"teeType": "pro"}},
        "teePad": {"latitude": lat, "longitude": lon},
        "targetPosition": {"targetPositionId": target_id or f"b{number}", "status": "active",
                           "latitude": lat + length_deg, "longitude": lon,
                           "targetType": {"type": "basket", "basketModel": {"name": "M", "manufacturer": "X"}}},
        "basket": {"latitude": lat + length_deg, "longitude": lon},
        "doglegs": doglegs if doglegs is not None else [],
    }


def player(pid: str, name: str, account: bool = True, full_name: str | None = None):
    if account:
        return ("users", {"objectId": pid, "fullName": full_name if full_name is not None else name, "name": name,
                          "username": pid.lower(), "createdAt": "2020-01-01T00:00:00.000Z",
                          "updatedAt": "2020-01-01T00:00:00.000Z"})
    return ("players", {"objectId": pid, "name": name, "isDeleted": False, "createdAt": "2020-01-01T00:00:00.000Z",
                        "updatedAt": "2020-01-01T00:00:00.000Z"})


def entry(eid: str, members, strokes, throws=None, rating=None, starting=0, updated="2024-06-01T18:00:00.000Z"):
    e = {"objectId": eid, "createdAt": "2024-06-01T14:00:00.000Z", "updatedAt": updated,
         "includeInHandicaps": True, "includeInProfile": True, "startingScore": starting, "roundRating": rating,
         "players": [], "users": []}
    for kind, m in members:
        e[kind].append(m)
    scores = []
    for i, s in enumerate(strokes):
        t = (throws or {}).get(i + 1, [])
        scores.append({"strokes": s, "changeVersion": 1,
                       "holeThrows": [{"landingZone": z, "distance": d} for z, d in t]})
    e["holeScores"] = scores
    return e


def card(cid: str, holes, entries, course_id="c1", course_name="Test Park", layout_id="l1", layout_name="Main",
         start="2024-06-01T14:00:00.000Z", end="2024-06-01T16:00:00.000Z", starting_hole_index=0, version=1,
         steps=1000, notes=None, finished=True, deleted=False, creator="u1", updated="2024-06-01T18:00:00.000Z",
         weather=None):
    return {
        "objectId": cid, "courseId": course_id, "courseName": course_name, "layoutId": layout_id,
        "layoutName": layout_name, "startDate": {"__type": "Date", "iso": start},
        "endDate": {"__type": "Date", "iso": end} if end else None, "playFormat": "singles",
        "startingHoleIndex": starting_hole_index, "stepCount": steps, "floorsAscended": 1, "floorsDescended": 1,
        "distance": 1609.0, "difficulty": "very-hard", "customName": None, "notes": notes, "version": version,
        "usesValidSmartLayout": True, "isFinished": finished, "isSimpleScoring": False, "isPublic": True,
        "isDeleted": deleted, "createdAt": start, "updatedAt": updated, "createdBy": {"objectId": creator},
        "users": [{"objectId": creator}], "weather": weather, "holes": holes, "entries": entries,
    }


def raw_rows(docs, user="tester", start=datetime(2024, 6, 3, 6, 0, 0)):
    """Raw-table rows for documents, loaded one minute apart in the given order."""
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        u = user if isinstance(user, str) else user[i]
        rows.append((text, u, f"{u}/data_20240603_060000.parquet", start + timedelta(minutes=i)))
    return rows


RAW_SCHEMA = "raw_data string, user_name string, file_name string, loaded_at timestamp_ntz"


def raw_df(spark, docs, user="tester"):
    return spark.createDataFrame(raw_rows(docs, user), RAW_SCHEMA)
