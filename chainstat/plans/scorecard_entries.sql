-- Entry x hole x participant fan-out; entries without scores or participants keep null columns.
WITH d AS ({{deduped_cards}}),
e AS (
    SELECT scorecard_id, unnest(json_extract(j, '$.entries[*]')) AS e FROM d
    WHERE json_type(j, '$.entries') = 'ARRAY'
),
ids AS (
    SELECT scorecard_id, json_extract_string(e, '$.objectId') AS entry_id, e,
           list_concat(
               coalesce(CASE WHEN json_type(e, '$.players') = 'ARRAY' THEN json_extract_string(e, '$.players[*].objectId') END, []::VARCHAR[]),
               coalesce(CASE WHEN json_type(e, '$.users') = 'ARRAY' THEN json_extract_string(e, '$.users[*].objectId') END, []::VARCHAR[])) AS ids,
           CASE WHEN json_type(e, '$.holeScores') = 'ARRAY' THEN json_extract_string(e, '$.holeScores[*].strokes') END AS strokes
    FROM e
),
hrows AS (
    SELECT scorecard_id, entry_id, ids, h.n AS hole_number, try_cast(strokes[h.n] AS INTEGER) AS hole_strokes
    FROM ids, (SELECT unnest(range(1, len(strokes) + 1)) AS n) h
    WHERE len(strokes) > 0
    UNION ALL
    SELECT scorecard_id, entry_id, ids, NULL, NULL FROM ids WHERE strokes IS NULL OR len(strokes) = 0
)
SELECT scorecard_id, entry_id, hole_number::INTEGER AS hole_number, hole_strokes, p.id AS player_id
FROM hrows, (SELECT unnest(ids) AS id) p
WHERE len(ids) > 0
UNION ALL
SELECT scorecard_id, entry_id, hole_number::INTEGER, hole_strokes, NULL FROM hrows WHERE len(ids) = 0
