-- Courses listed on stored course-directory pages (one row per linked course item).
WITH p AS (
    SELECT page_id, html FROM scraped_pages
    WHERE regexp_extract(url, '^[a-z]+://[^/]+(/[^?#]*)', 1) = '/course-directory'
), items AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?is)<div\b[^>]*class="[^"]*\bcourse-item\b[^"]*"[^>]*>(.*?)</div>', 1)) AS item
    FROM p
), links AS (
    SELECT page_id, regexp_extract(item, '(?is)<a\b[^>]*href="([^"]*)"[^>]*>(.*?)</a>', 1) AS href,
           regexp_extract(item, '(?is)<a\b[^>]*href="([^"]*)"[^>]*>(.*?)</a>', 2) AS label
    FROM items
)
SELECT page_id, regexp_extract(href, '([^/?#]+)/?(?:[?#].*)?$', 1) AS course_id,
       trim(replace(replace(replace(replace(regexp_replace(label, '<[^>]*>', '', 'g'),
            '&ndash;', '–'), '&mdash;', '—'), '&copy;', '©'), '&amp;', '&')) AS name,
       href AS url
FROM links WHERE href <> ''
