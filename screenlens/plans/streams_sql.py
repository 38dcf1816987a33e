"""DuckDB reference queries for each stream's expected output after all input rows are processed."""

from screenlens.plans.catalog_sql import WORKS_CTES
from screenlens.plans.sentiment_sql import LABELLED_CTES, POLARITY_COUNTS

_PAGES_WITH_HOST = (
    "(SELECT *, regexp_extract(url, '://([^/]*)', 1) AS host FROM captured_pages)"
)

MAINTAINED_CATALOG_SQL = (
    f"WITH {WORKS_CTES} SELECT * EXCLUDE (row_index, cast_size) FROM catalog_rows"
)

SCORED_REVIEWS_SQL = f"WITH {LABELLED_CTES} SELECT * FROM labelled"

WEEKLY_SENTIMENT_SQL = f"""
WITH {LABELLED_CTES},
counted AS (
    SELECT * FROM labelled QUALIFY seq = min(seq) OVER (PARTITION BY url, review_author, review_date, review_title))
SELECT url, date_trunc('week', review_date)::DATE AS week_start, {POLARITY_COUNTS} FROM counted GROUP BY ALL
"""

CRAWL_HEALTH_SQL = f"""
SELECT host, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status = 404) AS n_missing,
       count(*) - n_ok - n_missing AS n_failed, n_failed / count(*) AS failure_share
FROM {_PAGES_WITH_HOST} GROUP BY host, hour_start
"""

BLOCK_EPISODES_SQL = f"""
WITH failures AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at)) AS gap
    FROM {_PAGES_WITH_HOST} WHERE coalesce(status, 0) NOT IN (200, 404)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY host ORDER BY fetched_at) AS episode
    FROM failures)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
       count(*) FILTER (status = 429) AS n_rate_limited
FROM numbered GROUP BY host, episode
"""

REVIEW_FETCH_LAG_SQL = """
WITH fetched AS (SELECT * FROM captured_pages WHERE status = 200)
SELECT visit.page_id, visit.url, visit.fetched_at, later.page_id AS reviews_page_id,
       epoch_us(later.fetched_at) - epoch_us(visit.fetched_at) AS lag_micros
FROM fetched visit LEFT JOIN fetched later
     ON later.page_kind = 'reviews' AND split_part(later.url, '/reviews', 1) = visit.url
        AND epoch_us(later.fetched_at) - epoch_us(visit.fetched_at) BETWEEN 0 AND 600000000
WHERE visit.page_kind = 'title'
QUALIFY row_number() OVER (PARTITION BY visit.page_id ORDER BY later.fetched_at, later.page_id) = 1
"""
