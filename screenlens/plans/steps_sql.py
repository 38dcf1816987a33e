"""DuckDB reference queries for the individual pipeline steps that do not parse HTML."""

from screenlens.plans.catalog_sql import WORKS_CTES
from screenlens.plans.collection_sql import (
    BIRTH_DATE_EXPR,
    FETCHED_PEOPLE_CTE,
    ASCII_SLUG_EXPR,
    WHITESPACE_CHARS,
)
from screenlens.plans.sentiment_sql import strip_footers_sql


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def _strip_label_sql(column: str, label: str) -> str:
    return (
        _trim_sql(f"replace(replace({_trim_sql(column)}, chr(10), ''), '{label}', '')")
        + f" AS {column}"
    )


NAME_SLUGS_SQL = f"""
SELECT seq, name, if(len(words) > 2, words[1] || '_' || words[-1], replace(plain, ' ', '_')) AS slug
FROM (SELECT *, replace(lower(name), '''', '') AS plain, regexp_extract_all(plain, '[^{WHITESPACE_CHARS}]+') AS words
      FROM person_profiles)
"""

NUMBERED_PEOPLE_SQL = (
    "SELECT row_number() OVER (ORDER BY seq) AS row_index, * FROM people"
)

FOLDED_SLUGS_SQL = f"SELECT *, {ASCII_SLUG_EXPR} AS folded_slug FROM people"

FETCH_HISTORY_SQL = (
    f"WITH {FETCHED_PEOPLE_CTE} SELECT * EXCLUDE (slug) FROM fetched_people"
)

CLEANED_FIELDS_SQL = f"""
SELECT seq, {_strip_label_sql('birthday_raw', 'Birthday: ')}, {_strip_label_sql('birthplace', 'Birthplace: ')}
FROM person_profiles
"""

BIRTH_DATES_SQL = (
    f"SELECT seq, birthday_raw, {BIRTH_DATE_EXPR} AS birth_date FROM person_profiles"
)

RENAMED_CREDITS_SQL = """
SELECT critic_score AS Tomatometer, audience_score AS Audience_Score, title AS Title, role_name AS "Character",
       box_office AS Box_Office, release_year AS "Year", person AS "Cast"
FROM credits
"""

FILLED_CREDITS_SQL = f"WITH {WORKS_CTES} SELECT * FROM filled"

DEDUPLICATED_CREDITS_SQL = f"WITH {WORKS_CTES} SELECT * FROM kept"

JOINED_CASTS_SQL = (
    f"WITH {WORKS_CTES} SELECT * EXCLUDE (row_index, cast_size) FROM works"
)

FIRST_VALUES_SQL = f"""
WITH {WORKS_CTES}
SELECT works.title, works.critic_score, works.box_office,
       cut.critic_score AS first_critic_score, cut.audience_score AS first_audience_score,
       cut.box_office AS first_box_office, cut.release_year AS first_release_year
FROM works JOIN catalog_rows cut USING (row_index)
"""

SORTED_TITLES_SQL = r"""
SELECT * FROM (SELECT seq, coalesce(COLUMNS(* EXCLUDE (seq)), '') AS "\0" FROM titles)
ORDER BY title, critic_score, box_office, seq
"""

TITLE_URLS_SQL = """
SELECT page_id, url, replace(url, '/reviews/?ref_=tt_ql_urv', '') AS title_url FROM captured_pages
WHERE page_kind = 'reviews'
"""

ONE_LINE_TEXTS_SQL = """
SELECT seq, replace(review_title, chr(10), ' ') AS review_title, replace(review_text, chr(10), ' ') AS review_text
FROM reviews
"""

TEXTS_WITHOUT_FOOTERS_SQL = (
    f"SELECT seq, review_title, review_text FROM ({strip_footers_sql('reviews')})"
)
