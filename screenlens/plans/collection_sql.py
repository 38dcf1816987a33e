"""DuckDB SQL reference queries for the collection jobs that do not parse HTML."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\s\x0b\x85\p{Z}"

ASCII_SLUG_EXPR = """
array_to_string([
    CASE WHEN regexp_full_match(strip_accents(letter), '[A-Za-z]') THEN strip_accents(letter)
         ELSE coalesce(MAP {'ß': 'ss', 'æ': 'ae', 'œ': 'oe', 'ø': 'o', 'ł': 'l', 'đ': 'd', 'ð': 'd', 'þ': 'th'}[letter],
                       letter) END
    FOR letter IN regexp_extract_all(slug, '(?s).')], '')
"""

_CLEAN_BIRTHDAY_EXPR = (
    f"trim(regexp_replace(birthday_raw, '[{WHITESPACE_CHARS}]+', ' ', 'g'))"
)
BIRTH_DATE_EXPR = f"""
CASE WHEN regexp_full_match({_CLEAN_BIRTHDAY_EXPR}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}')
          AND NOT contains(birthday_raw, '0000')
     THEN try_strptime({_CLEAN_BIRTHDAY_EXPR}, ['%Y-%m-%d', '%b %d, %Y'])::DATE END
"""

# CTE that summarizes the profile fetch attempts and their outcome for each listed person.
FETCHED_PEOPLE_CTE = f"""
fetched_people AS (
    SELECT seq, slug, url,
           first(page_id ORDER BY fetched_at DESC, page_id DESC) FILTER (status = 200) AS page_id,
           CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(status = 404) THEN 'missing'
                WHEN count(fetched_at) > 0 THEN 'failed' ELSE 'uncaptured' END AS outcome,
           count(fetched_at) AS attempts, max(fetched_at) AS last_tried_at,
           first(status ORDER BY fetched_at DESC, captured_pages.page_id DESC) AS last_status
    FROM (SELECT *, 'https://critics.example/celebrity/' || {ASCII_SLUG_EXPR} AS url FROM people)
         LEFT JOIN captured_pages USING (url)
    GROUP BY seq, slug, url)
"""

PROFILE_WORKLIST_SQL = f"""
WITH {FETCHED_PEOPLE_CTE}
SELECT seq, slug, url, page_id, if(slug IS NULL, 'no_slug', outcome) AS outcome FROM fetched_people
"""

RESUME_PROFILE_RUN_SQL = f"""
WITH {FETCHED_PEOPLE_CTE}
SELECT url, row_number() OVER (ORDER BY min(seq)) - 1 AS queue_pos, min(seq) AS first_seq,
       attempts, last_tried_at, last_status
FROM fetched_people WHERE slug IS NOT NULL AND outcome IN ('failed', 'uncaptured')
GROUP BY url, attempts, last_tried_at, last_status
"""

DISTINCT_PROFILES_SQL = f"""
SELECT min(seq) AS first_seq, name, {BIRTH_DATE_EXPR} AS birth_date,
       arg_max(picture, seq) FILTER (picture NOT IN ('', 'Not Available')) AS picture,
       arg_max(birthplace, seq) FILTER (birthplace NOT IN ('', 'Not Available')) AS birthplace,
       count(*) AS n_rows
FROM person_profiles WHERE name <> '' GROUP BY name, birth_date
"""

REVIEW_WORKLIST_SQL = """
SELECT seq, coalesce(title, '') AS title, split_part(coalesce(cast_list, ''), ', ', 1) AS lead_name FROM titles
"""

SPLIT_TITLE_WORKLIST_SQL = f"""
SELECT seq, shard, row_number() OVER (PARTITION BY shard ORDER BY seq) - 1 AS pos, title, lead_name
FROM (SELECT *, ((row_number() OVER (ORDER BY seq) - 1) * 16 // count(*) OVER () + 1)::INTEGER AS shard
      FROM ({REVIEW_WORKLIST_SQL}))
"""

BEST_HITS_SQL = """
SELECT title, person AS lead_name, first(title_url ORDER BY hit_rank NULLS LAST, title_url) AS title_url
FROM title_index WHERE title_index.title_url IS NOT NULL GROUP BY title, person
"""

RESOLVE_TITLES_SQL = f"SELECT * FROM ({REVIEW_WORKLIST_SQL}) JOIN ({BEST_HITS_SQL}) USING (title, lead_name)"

RESUME_REVIEW_RUN_SQL = f"""
SELECT *, CASE WHEN n_saved = 0 THEN row_number() OVER (PARTITION BY n_saved ORDER BY first_seq) - 1 END AS queue_pos
FROM (SELECT title_url, min(seq) AS first_seq, count(*) AS n_titles,
             (SELECT count(*) FROM reviews WHERE url = title_url) AS n_saved
      FROM ({RESOLVE_TITLES_SQL}) GROUP BY title_url)
"""

CAP_REVIEWS_SQL = """
SELECT seq, (row_number() OVER (PARTITION BY url ORDER BY seq) - 1)::INTEGER AS pos, * EXCLUDE (seq)
FROM reviews QUALIFY pos < 250
"""

DISTINCT_REVIEWS_SQL = """
SELECT *, count(*) OVER same_review AS n_copies FROM reviews
WINDOW same_review AS (PARTITION BY url, review_author, review_date, review_title)
QUALIFY seq = min(seq) OVER same_review
"""
