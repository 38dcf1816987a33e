"""DuckDB SQL reference queries for the catalog jobs."""

from screenlens.plans.collection_sql import DISTINCT_PROFILES_SQL


def _parse_percent_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '(100|0?[0-9]{{1,2}})%') THEN rtrim({column}, '%')::INTEGER END"


def _parse_dollars_sql(column: str) -> str:
    amount = (
        f"try_cast(regexp_replace({column}, '[$,KMB]', '', 'g') AS DECIMAL(28, 12))"
    )
    multiplier = f"CASE right({column}, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END"
    return rf"""
        CASE WHEN regexp_full_match({column}, '\$[0-9]([0-9,]*[0-9])?(\.[0-9]+)?[KMB]?')
                  AND round({amount} * {multiplier}) < 1000000000000000
             THEN round({amount} * {multiplier})::BIGINT END"""


def _parse_year_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '^[0-9]{{4}}') AS INTEGER)"


# Shared CTEs that deduplicate credits, aggregate them into works, parse numeric columns and list cast members.
WORKS_CTES = f"""
filled AS (SELECT seq, coalesce(COLUMNS(* EXCLUDE (seq)), '') AS "\\0" FROM credits),
kept AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY person, title, critic_score, box_office ORDER BY seq) = 1),
works AS (
    SELECT row_number() OVER (ORDER BY title, critic_score, box_office) - 1 AS row_index, min(seq) AS first_seq,
           title, string_agg(person, ', ' ORDER BY seq) AS cast_list,
           critic_score, arg_min(audience_score, seq) AS audience_score,
           string_agg(role_name, ', ' ORDER BY seq) AS role_list,
           box_office, arg_min(release_year, seq) AS release_year, count(nullif(person, '')) AS cast_size
    FROM kept GROUP BY title, critic_score, box_office),
catalog_rows AS (
    SELECT * REPLACE (split_part(critic_score, ', ', 1) AS critic_score,
                      split_part(audience_score, ', ', 1) AS audience_score,
                      split_part(box_office, ', ', 1) AS box_office,
                      split_part(release_year, ', ', 1) AS release_year)
    FROM works),
typed AS (
    SELECT row_index, title, {_parse_percent_sql('critic_score')} AS critic_pct,
           {_parse_percent_sql('audience_score')} AS audience_pct, {_parse_dollars_sql('box_office')} AS box_office_usd,
           {_parse_year_sql('release_year')} AS title_year, cast_size
    FROM catalog_rows),
members AS (
    SELECT row_index, title, person FROM kept JOIN works USING (title, critic_score, box_office)
    WHERE person <> '')
"""

TITLE_CATALOG_SQL = (
    f"WITH {WORKS_CTES} SELECT * EXCLUDE (first_seq, cast_size) FROM catalog_rows"
)

TYPED_TITLES_SQL = f"WITH {WORKS_CTES} SELECT * FROM typed"

CAST_BY_TITLE_SQL = f"""
WITH {WORKS_CTES}
SELECT title, string_agg(person, ', ' ORDER BY seq) AS cast_list, count(*) AS n_credits FROM kept GROUP BY title
"""

COUNT_NON_NULL_SQL = f"""
WITH {WORKS_CTES},
staged AS (
    SELECT 'read' AS stage, count(COLUMNS(* EXCLUDE (seq))) FROM credits
    UNION ALL SELECT 'filled', count(COLUMNS(* EXCLUDE (seq))) FROM filled
    UNION ALL SELECT 'deduplicated', count(COLUMNS(* EXCLUDE (seq))) FROM kept
    UNION ALL SELECT 'grouped', count(critic_score), count(audience_score), count(title), count(role_list),
                     count(box_office), count(release_year), count(cast_list) FROM works)
SELECT * FROM (UNPIVOT staged ON COLUMNS(* EXCLUDE (stage)) INTO NAME column_name VALUE n)
"""

HEAD_ROWS_SQL = "SELECT (row_number() OVER (ORDER BY seq) - 1)::INTEGER AS pos, * FROM credits QUALIFY pos < 5"

SAMPLE_ROWS_SQL = (
    f"{TITLE_CATALOG_SQL} ORDER BY md5('42:' || row_index), row_index LIMIT 50"
)

FILTER_ROLES_SQL = """
WITH judged AS (
    SELECT seq, title, role_name, person, coalesce(role_name, '') AS role_text,
           'Director|Music Performer|Screenwriter|Producer|Cinematographer|Production|Writer' AS crew
    FROM credits)
SELECT 'drop_exact' AS filter_name, seq, title, role_name, person FROM judged
WHERE NOT regexp_full_match(role_text, crew)
UNION ALL SELECT 'drop_containing', seq, title, role_name, person FROM judged
WHERE NOT regexp_matches(role_text, crew)
UNION ALL SELECT 'keep_containing', seq, title, role_name, person FROM judged
WHERE regexp_matches(role_text, 'Director|Guest|Music Performer|Screenwriter|Producer')
"""

VALIDATE_CREDITS_SQL = f"""
SELECT seq,
       CASE WHEN person IS NULL AND {_parse_year_sql('release_year')} IS NULL THEN 'shifted'
            WHEN coalesce(person, '') = '' THEN 'no_person'
            WHEN coalesce(title, '') = '' THEN 'no_title'
            WHEN critic_score <> 'No Score Yet' AND {_parse_percent_sql('critic_score')} IS NULL THEN 'bad_score'
            WHEN audience_score <> 'No Score Yet' AND {_parse_percent_sql('audience_score')} IS NULL THEN 'bad_score'
            WHEN box_office IS DISTINCT FROM '-' AND {_parse_dollars_sql('box_office')} IS NULL THEN 'bad_box_office'
            WHEN {_parse_year_sql('release_year')} IS NULL THEN 'bad_year' END AS reason,
       title, person
FROM credits WHERE reason IS NOT NULL
"""

TITLE_IDENTITY_CONFLICTS_SQL = f"""
WITH {WORKS_CTES},
named AS (
    SELECT *, count(DISTINCT (critic_score, box_office)) OVER (PARTITION BY title, person) AS own_works
    FROM filled WHERE person <> '' AND title <> '')
SELECT title, count(DISTINCT (critic_score, box_office)) AS n_works, count(DISTINCT person) AS n_persons,
       count(DISTINCT person) FILTER (own_works > 1) AS n_shared_persons,
       count(DISTINCT {_parse_year_sql('release_year')}) AS n_years
FROM named GROUP BY title HAVING n_works > 1
"""

MERGED_WORKS_SQL = rf"""
WITH RECURSIVE {WORKS_CTES},
split AS (
    SELECT row_number() OVER (ORDER BY title, critic_score, box_office) AS id, title, critic_score, box_office,
           lower(regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS name,
           list(DISTINCT person) AS persons, list_distinct(list({_parse_year_sql('release_year')})) AS years
    FROM filled WHERE person <> '' AND title <> '' GROUP BY title, critic_score, box_office),
links AS (
    SELECT a.id AS a, b.id AS b FROM split a JOIN split b USING (name)
    WHERE list_has_any(a.years, b.years) AND split_part(a.box_office, ', ', 1) = split_part(b.box_office, ', ', 1)
          OR 2 * len(list_intersect(a.persons, b.persons)) > least(len(a.persons), len(b.persons))),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
grouped AS (
    SELECT a AS id, first(id ORDER BY len(persons) DESC, id) AS leading_id, count(*) AS n_works,
           len(list_distinct(flatten(list(persons)))) AS n_persons
    FROM reached JOIN split ON id = b GROUP BY a)
SELECT own.title, own.critic_score, own.box_office, main.title AS merged_title,
       main.critic_score AS merged_critic_score, main.box_office AS merged_box_office, n_works, n_persons
FROM split own JOIN grouped USING (id) JOIN split main ON main.id = leading_id
"""

LINKED_ROLES_SQL = f"""
WITH {WORKS_CTES},
names AS (SELECT person FROM credits UNION SELECT name FROM person_profiles),
persons AS (SELECT row_number() OVER (ORDER BY person) - 1 AS person_id, person FROM names WHERE person <> ''),
chosen AS (
    SELECT name AS person, count(*) OVER (PARTITION BY name) AS n, picture, birth_date, birthplace
    FROM ({DISTINCT_PROFILES_SQL})
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY birth_date IS NULL, first_seq) = 1)
SELECT row_index AS work_id, row_number() OVER (PARTITION BY row_index ORDER BY seq) - 1 AS cast_pos, title,
       person_id, person, role_name, coalesce(n, 0) AS n_profiles, picture, birth_date, birthplace
FROM kept JOIN works USING (title, critic_score, box_office) JOIN persons USING (person) LEFT JOIN chosen USING (person)
"""

PERSON_CAREERS_SQL = f"""
WITH {WORKS_CTES}
SELECT person, count(*) AS n_works, min(title_year) AS first_year, max(title_year) AS last_year,
       avg(critic_pct) AS mean_critic_pct, avg(audience_pct) AS mean_audience_pct,
       sum(box_office_usd)::BIGINT AS total_box_office_usd,
       first(title ORDER BY critic_pct DESC, title) FILTER (critic_pct IS NOT NULL) AS best_title
FROM members JOIN typed USING (row_index, title) WHERE title <> '' GROUP BY person
"""

TOP_TITLES_BY_YEAR_SQL = f"""
WITH {WORKS_CTES},
entries AS (
    SELECT title_year, row_index, title, unnest(['critics', 'audience', 'box_office', 'disagreement']) AS chart,
           unnest([critic_pct, audience_pct, box_office_usd, abs(critic_pct - audience_pct)]) AS metric
    FROM typed WHERE title_year IS NOT NULL AND title <> '')
SELECT chart, title_year,
       row_number() OVER (PARTITION BY chart, title_year ORDER BY metric DESC, row_index)::INTEGER AS place,
       row_index, title, metric
FROM entries WHERE metric IS NOT NULL QUALIFY place <= 10
"""

BOX_OFFICE_ROLLUP_SQL = f"""
WITH {WORKS_CTES},
periods AS (
    SELECT *, unnest(['year', 'decade', 'all']) AS grain,
           unnest([title_year::VARCHAR, (title_year // 10 * 10) || 's', 'all']) AS known_period
    FROM typed)
SELECT grain, coalesce(known_period, 'unknown') AS period, count(*) AS n_works,
       count(box_office_usd) AS n_with_box_office, sum(box_office_usd)::BIGINT AS total_box_office_usd,
       median(box_office_usd) AS median_box_office_usd,
       avg(critic_pct) AS mean_critic_pct, avg(audience_pct) AS mean_audience_pct
FROM periods GROUP BY ALL
"""

CAST_AGE_BY_ORIGIN_SQL = f"""
WITH {WORKS_CTES},
usable AS (
    SELECT name AS person, birth_date, birthplace FROM ({DISTINCT_PROFILES_SQL})
    WHERE birth_date IS NOT NULL QUALIFY count(*) OVER (PARTITION BY name) = 1)
SELECT coalesce(string_split(birthplace, ', ')[-1], 'unknown') AS country, title_year // 10 * 10 AS decade,
       count(*) AS n_credits, count(DISTINCT person) AS n_persons, avg(title_year - year(birth_date)) AS mean_age
FROM members JOIN usable USING (person) JOIN typed USING (row_index)
WHERE title_year - year(birth_date) BETWEEN 0 AND 110 GROUP BY ALL
"""
