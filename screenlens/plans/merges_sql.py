"""DuckDB SQL reference query for the title catalog upsert."""

from screenlens.plans.catalog_sql import TITLE_CATALOG_SQL

UPSERT_TITLE_CATALOG_SQL = rf"""
WITH saved AS (
    SELECT * EXCLUDE (seq) FROM (SELECT seq, coalesce(COLUMNS(* EXCLUDE (seq)), '') AS "\0" FROM titles)
    QUALIFY seq = max(seq) OVER (PARTITION BY title, critic_score, box_office)),
incoming AS (
    SELECT * EXCLUDE (row_index) FROM ({TITLE_CATALOG_SQL})
    QUALIFY row_index = min(row_index) OVER (PARTITION BY title, critic_score, box_office))
SELECT *, 'kept' AS merge_action FROM saved ANTI JOIN incoming USING (title, critic_score, box_office)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN saved USING (title, critic_score, box_office)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM saved)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM saved)
                                   SEMI JOIN saved USING (title, critic_score, box_office)
"""
