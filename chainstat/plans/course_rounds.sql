-- The best 20 rounds (with ties) on each layout by score, then rating, with strokes by hole.
WITH f AS (SELECT * FROM ({{finished_rounds}}) x WHERE round_score IS NOT NULL),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY layout_key ORDER BY round_score ASC, round_rating DESC NULLS LAST))::INTEGER AS rank
    FROM f
),
top AS (SELECT * FROM ranked WHERE rank <= 20),
played AS (
    SELECT t.entry_id, p.hole_number, p.strokes FROM top t JOIN ({{played_hole_rows}}) p USING (entry_id)
),
strokes AS (
    SELECT entry_id,
           list_transform(range(1, max(hole_number) + 1),
                          lambda n: coalesce(list_filter(list({'n': hole_number, 's': strokes}), lambda x: x.n = n)[1].s, 0)) AS hole_strokes
    FROM played GROUP BY entry_id
)
SELECT layout_key, rank, entry_id, competitor_id, start_date, round_score, round_rating, s.hole_strokes
FROM top LEFT JOIN strokes s USING (entry_id)
