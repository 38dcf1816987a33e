"""DuckDB SQL reference queries for CSV export round trips."""

EXPORTED_REVIEWS_SQL = r"""
SELECT nullif(COLUMNS(* EXCLUDE (seq, review_date)), '') AS "\0", review_date FROM reviews
"""

EXPORTED_PROFILES_SQL = r"""
SELECT row_number() OVER (ORDER BY seq) - 1 AS row_index, nullif(COLUMNS(* EXCLUDE (seq)), '') AS "\0"
FROM person_profiles
"""
