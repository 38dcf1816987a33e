"""DuckDB SQL reference queries for the page jobs that do not parse HTML."""

ROUTE_BY_STATUS_SQL = """
SELECT page_id, url, status,
       CASE status WHEN 200 THEN 'ok' WHEN 404 THEN 'missing' ELSE 'failed' END AS outcome,
       outcome = 'ok'
           AND row_number() OVER (PARTITION BY url, status ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_current
FROM captured_pages
"""
