"""DuckDB SQL reference queries that find frequent co-stars and similar casts with brute-force self-joins."""

from screenlens.plans.catalog_sql import WORKS_CTES

FREQUENT_COSTARS_SQL = f"""
WITH {WORKS_CTES}
SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_shared
FROM members a JOIN members b USING (row_index, title)
WHERE title <> '' AND a.person < b.person GROUP BY ALL HAVING n_shared >= 3
"""

SIMILAR_CASTS_SQL = f"""
WITH {WORKS_CTES},
casts AS (SELECT * FROM members JOIN typed USING (row_index, title) WHERE title <> '' AND cast_size >= 5)
SELECT a.row_index AS work_a, b.row_index AS work_b, a.title AS title_a, b.title AS title_b,
       count(*) AS n_shared, n_shared / (a.cast_size + b.cast_size - n_shared) AS similarity
FROM casts a JOIN casts b USING (person) WHERE a.row_index < b.row_index
GROUP BY work_a, work_b, title_a, title_b, a.cast_size, b.cast_size
HAVING 10 * n_shared >= 7 * (a.cast_size + b.cast_size - n_shared)
"""
