"""DuckDB queries for the corpus job outputs that can be expressed in SQL. They read views named after the tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, unnest(range(len(words) - 2)) AS place,
           unnest(list_zip(words[:-3], words[2:-2], words[3:], true)) AS three
    FROM split),
repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1), range(3) AS steps(step)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
"""

BACKOFF_SCORES_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           [regexp_replace(lower(piece), '\pP+', '', 'g') FOR piece IN {_WORDS}] AS bare,
           [word FOR word IN bare IF word != ''] AS words
    FROM documents),
tokens AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ngrams AS (
    SELECT *, lag(word) OVER in_text AS before, lag(word, 2) OVER in_text AS two_before
    FROM tokens WINDOW in_text AS (PARTITION BY row_no ORDER BY place)),
elsewhere AS (
    SELECT row_no, place,
           count(*) OVER () - count(*) OVER (PARTITION BY row_no) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row_no) AS one,
           count(before) OVER (PARTITION BY word, before)
               - count(before) OVER (PARTITION BY word, before, row_no) AS two,
           count(two_before) OVER (PARTITION BY word, before, two_before)
               - count(two_before) OVER (PARTITION BY word, before, two_before, row_no) AS three
    FROM ngrams),
scored AS (
    SELECT row_no, one, least(place, 3) - CASE WHEN three > 0 THEN 3 WHEN two > 0 THEN 2 ELSE 1 END AS given_up,
           CASE WHEN three > 0 THEN three / lag(two) OVER in_text
                WHEN two > 0 THEN two / lag(one) OVER in_text
                ELSE (one + 1) / (total + 1) END AS share
    FROM elsewhere WINDOW in_text AS (PARTITION BY row_no ORDER BY place))
SELECT doc_id, count(share) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
       count(*) FILTER (one = 0) AS n_unseen, coalesce(sum(ln(share) + given_up * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (row_no)
GROUP BY row_no, doc_id
"""

COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(body, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + extra] FOR i IN generate_series(1, len(words) - extra)]) AS words
          FROM pieces, range(4) AS lengths(extra))
    GROUP BY ALL HAVING f >= 30),
nested AS (
    SELECT part.lang, part.words
    FROM (SELECT lang, f, words[i:j] AS words FROM counts, range(1, 4) AS starts(i), range(2, 5) AS ends(j)
          WHERE i < j AND j <= len(counts.words) AND j - i + 1 < len(counts.words)) longer
         JOIN counts part USING (lang, words)
    WHERE 100 * longer.f::HUGEINT >= 80 * part.f::HUGEINT),
scored AS (
    SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, cut.f AS a, head.f AS l, tail.f AS r,
           (2000000 * cut.f::HUGEINT // (head.f::HUGEINT + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN nested USING (lang, words)) cut
         JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[:k]
         JOIN counts tail ON tail.lang = cut.lang AND tail.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def _build_assignment_sql(iteration: int) -> str:
    return f"""
assigned_{iteration} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
           list_sum([(vector[i] - centre[i]) * (vector[i] - centre[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM vectors, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""


def _build_centroid_update_sql(iteration: int) -> str:
    return f"""{_build_assignment_sql(iteration)},
centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centre) AS centre
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS moved
        FROM (SELECT cluster, i, sum(vector[i]) AS total, count(*) AS n
              FROM assigned_{iteration}, range(1, 65) AS places(i) GROUP BY cluster, i)
        GROUP BY cluster) USING (cluster)),"""


CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INTEGER AS cluster, vector AS centre
    FROM vectors QUALIFY cluster < 16),{_build_centroid_update_sql(0)}{_build_centroid_update_sql(1)}{_build_centroid_update_sql(2)}{_build_assignment_sql(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS who, coalesce(text, '') AS said, who || chr(10) || said AS both_parts
    FROM conversations)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(both_parts || chr(10), '' ORDER BY turn NULLS FIRST, who, said)) AS turns_sha256,
       sum(if(who = 'assistant', length(said), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(who = 'assistant', said, ''), '' ORDER BY turn NULLS FIRST, who, said)) AS loss_sha256,
       sum(length('<turn>' || who || '<text>' || said || '</turn>')
           + len(regexp_extract_all(both_parts, '\\|</?turn>|<text>|<\|endoftext\|>')))::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id
"""
