-- Per finished round: fairway and putting percentages of attempts, green-in-regulation and parked rates of holes played.
WITH f AS ({{finished_rounds}}),
ts AS ({{throwing_stats}}),
a AS (
    SELECT entry_id, count(*) AS holes, coalesce(sum(fairway_hits), 0) AS fh, coalesce(sum(fairway_attempts), 0) AS fa,
           coalesce(sum(c1_putts_made), 0) AS c1m, coalesce(sum(c1_putts_attempted), 0) AS c1a,
           coalesce(sum(c1x_putts_made), 0) AS c1xm, coalesce(sum(c1x_putts_attempted), 0) AS c1xa,
           coalesce(sum(c2_putts_made), 0) AS c2m, coalesce(sum(c2_putts_attempted), 0) AS c2a,
           coalesce(sum(gir_c2), 0) AS g2, coalesce(sum(gir_c1), 0) AS g1, coalesce(sum(parked), 0) AS pk
    FROM ts GROUP BY entry_id
)
SELECT f.entry_id, f.competitor_id, f.start_date, coalesce(a.holes, 0)::INTEGER AS holes_played,
       coalesce(a.fh * 100.0 / nullif(a.fa, 0), 0) AS fairway_pct,
       coalesce(a.c1m * 100.0 / nullif(a.c1a, 0), 0) AS c1_pct,
       coalesce(a.c1xm * 100.0 / nullif(a.c1xa, 0), 0) AS c1x_pct,
       coalesce(a.c2m * 100.0 / nullif(a.c2a, 0), 0) AS c2_pct,
       coalesce(a.g2 * 100.0 / nullif(a.holes, 0), 0) AS gir_c2_pct,
       coalesce(a.g1 * 100.0 / nullif(a.holes, 0), 0) AS gir_c1_pct,
       coalesce(a.pk * 100.0 / nullif(a.holes, 0), 0) AS parked_pct
FROM f LEFT JOIN a USING (entry_id)
