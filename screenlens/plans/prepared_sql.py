"""DuckDB reference queries for the expected contents of the page store and search index."""

STORED_PAGES_SQL = """
SELECT page_id, url, page_kind, strlen(html) AS n_bytes, md5(html) AS html_md5 FROM captured_pages WHERE status = 200
"""

ADDRESS_HISTORIES_SQL = """
SELECT url, last(page_id ORDER BY fetched_at, page_id) FILTER (status = 200) AS page_id,
    CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(status = 404) THEN 'missing' ELSE 'failed' END AS outcome,
    count(*) AS attempts, max(fetched_at) AS last_tried_at, last(status ORDER BY fetched_at, page_id) AS last_status
FROM captured_pages GROUP BY url
"""

BEST_HITS_SQL = """
SELECT title, person AS lead_name, first(title_url ORDER BY hit_rank NULLS LAST, title_url) AS title_url
FROM title_index WHERE person IS NOT NULL AND title_url IS NOT NULL GROUP BY title, person
"""
