"""DuckDB reference queries for the sentiment jobs, scoring a token table with exact decimal arithmetic."""

from screenlens.functions.text import NA_TOKENS
from screenlens.plans.catalog_sql import WORKS_CTES
from screenlens.plans.collection_sql import BEST_HITS_SQL, WHITESPACE_CHARS

_FOOTER = r"{0} out of {0} found this helpful. Was this review helpful\? Sign in to vote. Permalink"
_PLAIN_FOOTER = _FOOTER.format("[0-9]+")
_LEAKED_FOOTER = _FOOTER.format("[0-9][0-9,]*")


def _tokenize_sql(table: str, text_col: str) -> str:
    """Build a subquery with one row per token: ``seq``, ``token_no``, original-case ``written`` and lowercase ``token``."""
    return f"""(
    SELECT seq, token_no, regexp_replace(chunk, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written,
           lower(written) AS token
    FROM (SELECT seq, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS token_no
          FROM (SELECT seq, regexp_extract_all({text_col}, '[^{WHITESPACE_CHARS}]+') AS chunks FROM {table}))
    WHERE length(written) > 1)"""


def _apply_preceding_token_sql(valence: str, distance: int, increment: str) -> str:
    """Build an expression that adjusts a valence for a booster, dampener or negator ``distance`` tokens earlier."""
    return f"""
        (CASE role_{distance} WHEN 'booster' THEN {valence} + sign({valence}) * {increment}
                              WHEN 'dampener' THEN {valence} - sign({valence}) * {increment}
                              WHEN 'negator' THEN {valence} * -0.74 ELSE {valence} END)::DECIMAL(24, 12)"""


def _score_text_sql(table: str, text_col: str, prefix: str) -> str:
    """Build a subquery that returns ``<prefix>_score`` and ``<prefix>_polarity`` of ``text_col`` for each ``seq``."""
    return f"""(
    WITH listed AS (
        SELECT *, coalesce(kind, if(contains(token, 'n''t'), 'negator', NULL)) AS own_role,
               regexp_matches(written, '\\p{{Lu}}') AND NOT regexp_matches(written, '\\p{{Ll}}') AS capitals
        FROM {_tokenize_sql(table, text_col)} LEFT JOIN lexicon USING (token)),
    in_context AS (
        SELECT *, capitals AND NOT bool_and(capitals) OVER whole AS stressed,
               min(token_no) FILTER (token = 'but') OVER whole AS but_no, lag(own_role, 1) OVER in_order AS role_1,
               lag(own_role, 2) OVER in_order AS role_2, lag(own_role, 3) OVER in_order AS role_3
        FROM listed WINDOW whole AS (PARTITION BY seq), in_order AS (PARTITION BY seq ORDER BY token_no)),
    valued AS (
        SELECT seq, valence + if(stressed, 0.733 * sign(valence), 0) AS v0, {_apply_preceding_token_sql('v0', 1, '0.293')} AS v1,
               {_apply_preceding_token_sql('v1', 2, '0.293 * 0.95')} AS v2, {_apply_preceding_token_sql('v2', 3, '0.293 * 0.9')} AS v3,
               CASE WHEN token_no < but_no THEN 0.5 WHEN token_no > but_no THEN 1.5 ELSE 1 END AS weight
        FROM in_context WHERE kind = 'word'),
    summed AS (
        SELECT seq, length({text_col}) - length(replace({text_col}, '!', '')) AS bangs,
               length({text_col}) - length(replace({text_col}, '?', '')) AS questions, coalesce(total, 0) AS plain,
               (plain + sign(plain) * (if(bangs > 4, 4, bangs) * 0.292
                   + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END)
               )::DOUBLE AS s
        FROM {table} LEFT JOIN (SELECT seq, sum(v3 * weight) AS total FROM valued GROUP BY seq) USING (seq))
    SELECT seq, round(s / sqrt(s * s + 15), 4) + 0 AS {prefix}_score,
           CASE WHEN {prefix}_score >= 0.05 THEN 'positive' WHEN {prefix}_score <= -0.05 THEN 'negative'
                WHEN {prefix}_score IS NOT NULL THEN 'neutral' END AS {prefix}_polarity
    FROM summed)"""


def _add_labels_sql(table: str) -> str:
    return f"""
    SELECT {table}.*, title_score, text_score, title_polarity, text_polarity
    FROM {table} JOIN {_score_text_sql(table, 'review_title', 'title')} USING (seq)
                 JOIN {_score_text_sql(table, 'review_text', 'text')} USING (seq)"""


def strip_footers_sql(table: str) -> str:
    """Build a query that replaces vote footers in review headlines and bodies with a space."""
    return f"""
    SELECT * REPLACE (regexp_replace(review_title, '{_PLAIN_FOOTER}', ' ', 'g') AS review_title,
                      regexp_replace(review_text, '{_PLAIN_FOOTER}', ' ', 'g') AS review_text)
    FROM {table}"""


COMPLETE_REVIEWS_SQL = f"""
SELECT * FROM reviews
WHERE review_date IS NOT NULL AND COLUMNS(* EXCLUDE (seq, review_date)) NOT IN {("", *NA_TOKENS)!r}
"""

STORED_TEXT_LABELS_SQL = f"""
SELECT seq, title_score, text_score, title_polarity, text_polarity FROM ({_add_labels_sql('reviews')})
"""

POLARITY_COUNTS = """
count(*) AS n_reviews, count(*) FILTER (text_polarity = 'positive') AS n_positive,
count(*) FILTER (text_polarity = 'neutral') AS n_neutral, count(*) FILTER (text_polarity = 'negative') AS n_negative
"""

_SCALED_SCORE_SUM = "sum(round(text_score * 10000))"
_MEAN_SCORE = f"{_SCALED_SCORE_SUM} / (count(*) * 10000)"

# Common table expressions: the cleaned reviews, their labels, and the summary per title.
LABELLED_CTES = f"""
cleaned AS ({strip_footers_sql(f'({COMPLETE_REVIEWS_SQL})')}),
labelled AS ({_add_labels_sql('cleaned')}),
summary AS (
    SELECT url, arg_min(title, seq) AS title, {POLARITY_COUNTS}, {_MEAN_SCORE} AS mean_score,
           min(review_date) AS first_date, max(review_date) AS last_date
    FROM labelled GROUP BY url)
"""

_SCORECARD_CTES = f"""
{WORKS_CTES}, {LABELLED_CTES},
scorecard AS (
    SELECT row_index, typed.title, title_year, critic_pct, audience_pct, box_office_usd, title_url,
           coalesce(n_reviews, 0) AS n_reviews, mean_score
    FROM typed JOIN catalog_rows USING (row_index)
         LEFT JOIN ({BEST_HITS_SQL}) hits ON hits.title = typed.title AND lead_name = split_part(cast_list, ', ', 1)
         LEFT JOIN summary ON url = title_url)
"""

SCORE_SENTIMENT_SQL = (
    f"SELECT seq, title_score, text_score FROM ({STORED_TEXT_LABELS_SQL})"
)

REVIEW_SENTIMENT_SQL = (
    f"WITH {LABELLED_CTES} SELECT * EXCLUDE (title_score, text_score) FROM labelled"
)

EXPAND_NEGATIONS_SQL = f"""
WITH {LABELLED_CTES},
expanded AS (
    SELECT seq, replace(review_title, 'n''t', ' not') AS review_title,
           replace(review_text, 'n''t', ' not') AS review_text
    FROM cleaned)
SELECT again.* EXCLUDE (title_score, text_score),
       again.title_polarity <> labelled.title_polarity OR again.text_polarity <> labelled.text_polarity AS label_changed
FROM ({_add_labels_sql('expanded')}) again JOIN labelled USING (seq)
"""

FOOTER_LEAK_AUDIT_SQL = f"""
WITH {LABELLED_CTES},
leaked AS (
    SELECT *, regexp_replace(review_text, '{_LEAKED_FOOTER}', ' ', 'g') AS repaired FROM labelled
    WHERE repaired <> review_text)
SELECT seq, url, text_score AS score_before, repaired_score AS score_after,
       text_polarity AS polarity_before, repaired_polarity AS polarity_after
FROM leaked JOIN {_score_text_sql('leaked', 'repaired', 'repaired')} USING (seq)
"""

TITLE_SENTIMENT_SUMMARY_SQL = f"WITH {LABELLED_CTES} SELECT * FROM summary"

HEADLINE_BODY_AGREEMENT_SQL = f"""
WITH {LABELLED_CTES},
pairs AS (
    SELECT *, unnest(['positive', 'neutral', 'negative']) AS text_polarity
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS title_polarity))
SELECT title_polarity, text_polarity, count(seq) AS n_reviews,
       count(seq) / nullif(sum(count(seq)) OVER (PARTITION BY title_polarity), 0) AS share_of_headline
FROM pairs LEFT JOIN labelled USING (title_polarity, text_polarity) GROUP BY title_polarity, text_polarity
"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {LABELLED_CTES}
SELECT url, month_start, count(*) AS n_reviews, {_MEAN_SCORE} AS mean_score,
       (sum(count(*)) OVER past_year)::BIGINT AS trailing_reviews,
       sum({_SCALED_SCORE_SUM}) OVER past_year / (trailing_reviews * 10000) AS trailing_mean_score
FROM (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM labelled) GROUP BY url, month_start
WINDOW past_year AS (PARTITION BY url ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""

NEGATIVE_REVIEW_BURSTS_SQL = f"""
WITH {LABELLED_CTES},
daily AS (
    SELECT url, review_date, count(DISTINCT review_author) AS n_authors,
           count(DISTINCT review_author) FILTER (text_polarity = 'negative') AS n_negative
    FROM labelled GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(n_negative), 0)::BIGINT FROM daily earlier
               WHERE earlier.url = daily.url AND daily.review_date - earlier.review_date BETWEEN 1 AND 28
              ) AS prior_negative
    FROM daily)
SELECT * FROM compared WHERE n_negative >= 5 AND 2 * n_negative > n_authors AND 28 * n_negative >= 5 * prior_negative
"""

REVIEWER_SUMMARY_SQL = f"""
WITH {LABELLED_CTES},
with_peers AS (
    SELECT *, (SELECT avg(text_score) FROM labelled peer
               WHERE peer.url = own.url AND peer.review_author <> own.review_author) AS peer_score
    FROM labelled own)
SELECT review_author, count(*) AS n_reviews, count(DISTINCT url) AS n_titles, {_MEAN_SCORE} AS mean_score,
       avg(text_score - peer_score) AS mean_gap, min(review_date) AS first_date, max(review_date) AS last_date
FROM with_peers GROUP BY review_author
"""

LEXICON_ACCURACY_SQL = f"""
WITH {LABELLED_CTES},
judged AS (
    SELECT polarity AS actual, unnest(['headline', 'body']) AS label_source,
           unnest([title_polarity, text_polarity]) AS predicted
    FROM labelled JOIN review_labels ON seq = review_seq WHERE polarity IN ('positive', 'neutral', 'negative')),
cells AS (
    SELECT *, unnest(['positive', 'neutral', 'negative']) AS polarity
    FROM (SELECT unnest(['headline', 'body']) AS label_source))
SELECT label_source, polarity, count(*) FILTER (actual = polarity) AS n_actual,
       count(*) FILTER (predicted = polarity) AS n_predicted,
       count(*) FILTER (actual = polarity AND predicted = polarity) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision_share, n_correct / nullif(n_actual, 0) AS recall_share,
       2 * n_correct / nullif(n_predicted + n_actual, 0) AS f1
FROM cells LEFT JOIN judged USING (label_source) GROUP BY label_source, polarity
"""

TITLE_SENTIMENT_WORDS_SQL = f"""
WITH {LABELLED_CTES}
SELECT url, if(valence > 0, 'positive', 'negative') AS side,
       row_number() OVER (PARTITION BY url, side ORDER BY count(DISTINCT seq) DESC, token)::INTEGER AS place,
       token, count(DISTINCT seq) AS n_reviews
FROM {_tokenize_sql('cleaned', 'review_text')} JOIN cleaned USING (seq) JOIN lexicon USING (token)
WHERE kind = 'word' AND valence <> 0 GROUP BY url, side, token QUALIFY place <= 5
"""

LEXICON_GAPS_SQL = f"""
WITH {LABELLED_CTES}
SELECT token, count(*) AS approx_count FROM {_tokenize_sql('cleaned', 'review_text')} ANTI JOIN lexicon USING (token)
GROUP BY token QUALIFY 5000 * count(*) >= sum(count(*)) OVER ()
"""

LEARNED_LEXICON_SQL = f"""
WITH {LABELLED_CTES},
judged AS (SELECT * FROM cleaned JOIN review_labels ON seq = review_seq WHERE NOT held_out)
SELECT token, count(DISTINCT seq) FILTER (polarity = 'positive') AS n_positive,
       count(DISTINCT seq) FILTER (polarity = 'negative') AS n_negative,
       ln(((n_positive + 1) / (SELECT count(*) + 2 FROM judged WHERE polarity = 'positive'))
          / ((n_negative + 1) / (SELECT count(*) + 2 FROM judged WHERE polarity = 'negative'))) AS learned_valence
FROM {_tokenize_sql('judged', 'review_text')} JOIN judged USING (seq) ANTI JOIN lexicon USING (token)
GROUP BY token HAVING n_positive + n_negative >= 10
"""

TITLE_SCORECARD_SQL = f"WITH {_SCORECARD_CTES} SELECT * FROM scorecard"

SCORE_CORRELATIONS_SQL = f"""
WITH {_SCORECARD_CTES},
measured AS (
    SELECT *, unnest(['critic_pct', 'audience_pct', 'box_office_usd']) AS measure,
           unnest([critic_pct, audience_pct, box_office_usd]) AS amount
    FROM (SELECT *, unnest(['all', (title_year // 10 * 10) || 's']) AS period FROM scorecard))
SELECT measure, period, count(*) AS n_works,
       CASE WHEN n_works >= 3 AND count(DISTINCT amount) > 1 AND count(DISTINCT mean_score) > 1
            THEN corr(amount, mean_score) END AS correlation
FROM measured WHERE mean_score IS NOT NULL AND amount IS NOT NULL AND period IS NOT NULL GROUP BY measure, period
"""

PERSON_SENTIMENT_SQL = f"""
WITH {_SCORECARD_CTES}
SELECT person, count(*) AS n_titles, sum(n_reviews)::BIGINT AS n_reviews, sum(n_positive)::BIGINT AS n_positive,
       sum(n_negative)::BIGINT AS n_negative, avg(mean_score) AS mean_title_score
FROM (SELECT DISTINCT person, title_url AS url FROM members JOIN scorecard USING (row_index))
     JOIN summary USING (url)
GROUP BY person
"""
