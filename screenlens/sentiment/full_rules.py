"""Full sentiment rule set: the standard rules plus the special cases they omit.

* A whitespace-delimited string is kept verbatim as a token if it is in the lexicon, so emoticons have valences.
  Emoticons are also recognised before a full stop and when attached to the end of a word.
* All-caps emphasis also applies to boosters and dampeners.
* Hedges such as "kind of" and "a bit" act as dampeners, and their own words contribute no valence.
* "never so" and "never this" intensify a word instead of negating it, as do "so" and "this" directly before it.
* "least" negates, except in "at least" and "very least".
* An idiom is a single token with its own valence. Phrases are matched left to right, longest match first, before
  one-letter words are dropped, and never across punctuation.
"""

import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from screenlens.functions.text import NON_SPACE
from screenlens.sentiment import rules
from screenlens.sentiment.lexicon import Lexicon, lookup_modifier, lookup_valence
from screenlens.sentiment.rules import (
    MODIFIER_STEP,
    NEGATION_FACTOR,
    FIXED_POINT_SCALE,
    word_at,
)
from screenlens.sentiment.tokens import (
    TOKEN_PATTERN,
    let,
    lowercase_tokens_sql,
    tokenize_sql,
)

# Common idioms with their valences, and two-word dampeners.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")

# Multipliers for "never so" directly before a word, and for "so" or "this" in a longer preceding context.
NEVER_SO_FACTOR, SO_FACTOR = 1.5, 1.25

# Default valences for common emoticons that are missing from the lexicon.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ":-d": 2.3,
    ";)": 0.9,
    ";-)": 1.0,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":/": -1.4,
    ":-/": -1.2,
    "</3": -3.0,
}

_RAW_TOKEN_PATTERN = f"{NON_SPACE}+"
_WORD_BEFORE_EMOTICON = r"\A\p{L}[\p{L}\x27]*+(?=[^)])"
_TRAILING_PUNCTUATION = "'.,!?'"


def with_phrases(lexicon: DataFrame, phrases: DataFrame | None = None) -> DataFrame:
    """Extend the lexicon table with any emoticons, idioms and hedges it is missing.

    Entries in ``phrases`` (columns ``phrase``, ``kind`` and ``valence``) take precedence over the built-in defaults.
    """
    if phrases is not None:
        custom = phrases.selectExpr(
            "phrase AS token",
            "if(kind = 'hedge', 'dampener', 'word') AS kind",
            "valence",
        )
        lexicon = lexicon.unionByName(custom.join(lexicon, "token", "left_anti"))
    defaults = lexicon.sparkSession.sql(
        f"""SELECT 'word' AS kind, explode({_sql_map(EMOTICONS | IDIOMS)}) AS (token, valence)
            UNION ALL SELECT 'dampener', explode({_sql_map(dict.fromkeys(DAMPENING_PHRASES, 0))})"""
    )
    return lexicon.unionByName(defaults.join(lexicon, "token", "left_anti"))


def score_texts_with_full_rules(
    df: DataFrame,
    lexicon: Lexicon,
    output_cols: Mapping[str, str],
    id_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add a struct per text column with its ``score`` and ``positive``, ``neutral`` and ``negative`` proportions.

    Emoticons, idioms and hedges are looked up in the lexicon; see ``with_phrases``.
    """
    expressions = [
        f"if({text} IS NULL, NULL, {_scores_sql(text, lexicon.max_words)}) AS {name}"
        for name, text in output_cols.items()
    ]
    return lexicon.evaluate(
        df,
        id_cols,
        _candidate_lookup_keys(f"concat_ws(' ', {', '.join(output_cols.values())})"),
        expressions,
    )


def _tokenize_sql(text: str, max_words: int) -> str:
    """Build SQL to tokenize the text. An idiom yields one token; a hedge yields two, split before its last word."""

    def phrase_sql(n_words: int | str) -> str:
        return _strip_punctuation(
            f"array_join(slice(pieces, place + 1, {n_words}), ' ')"
        )

    def is_phrase(n_words: int) -> str:
        in_lexicon = f"{lookup_valence('entry')} IS NOT NULL OR {lookup_modifier('entry')} <=> 'dampener'"
        return f"place + {n_words} <= size(pieces) AND {let(in_lexicon, entry=f'lower({phrase_sql(n_words)})')}"

    emoticon_split = let(
        f"if(head != '' AND {_has_valence(_emoticon_suffix('piece', 'head'))},"
        " array(head, substr(piece, length(head) + 1)), array(piece))",
        head=_leading_word("piece"),
    )
    match_length = (
        "".join(f"if({is_phrase(n)}, {n}, " for n in range(max_words, 1, -1))
        + "1"
        + ")" * (max_words - 1)
    )
    # Encode each raw token's longest match length as a character, so a regex can segment the phrases left to right.
    segment_pattern = "(?s)" + "|".join(
        rf"\x{n:02x}.{{{n - 1}}}" for n in range(1, max_words + 1)
    )
    single_token = f"""CASE WHEN {_has_valence("pieces[place]")} THEN pieces[place]
                      WHEN {_has_valence(_strip_trailing_punctuation("pieces[place]"))} THEN {_strip_trailing_punctuation("pieces[place]")}
                      ELSE regexp_extract(pieces[place], r'{TOKEN_PATTERN}', 0) END"""
    phrase_tokens = let(
        f"if({_has_valence('whole')}, array(whole), split(whole, ' (?=[^ ]*$)'))",
        whole=phrase_sql("n"),
    )
    matched_tokens = f"CASE n WHEN 1 THEN array({single_token}) WHEN 0 THEN array() ELSE {phrase_tokens} END"
    return let(
        f"array_remove(flatten(transform(lengths, (n, place) -> {matched_tokens})), '')",
        pieces=f"flatten(transform({tokenize_sql(text, _RAW_TOKEN_PATTERN)}, piece -> {emoticon_split}))",
        steps=tokenize_sql(
            f"array_join(transform(pieces, (piece, place) -> chr({match_length})), '')",
            segment_pattern,
        ),
        lengths="flatten(transform(steps, step -> array(length(step)) || array_repeat(0, length(step) - 1)))",
    )


def _candidate_lookup_keys(text: str) -> str:
    """Build SQL for every lexicon key that scoring the text could look up. Phrases are keyed by their first word."""
    word = _leading_word("piece")
    variants = ", ".join(
        [
            "piece",
            _strip_punctuation("piece"),
            _strip_trailing_punctuation("piece"),
            word,
            _emoticon_suffix("piece", word),
        ]
    )
    return lowercase_tokens_sql(
        f"flatten(transform({tokenize_sql(text, _RAW_TOKEN_PATTERN)}, piece -> array({variants})))"
    )


def _has_valence(token: str) -> str:
    return f"{lookup_valence(f'lower({token})')} IS NOT NULL"


def _strip_punctuation(text: str) -> str:
    return f"btrim({text}, {string.punctuation!r})"


def _strip_trailing_punctuation(raw_token: str) -> str:
    return f"trim(TRAILING {_TRAILING_PUNCTUATION} FROM {raw_token})"


def _leading_word(raw_token: str) -> str:
    return f"regexp_extract({raw_token}, r'{_WORD_BEFORE_EMOTICON}', 0)"


def _emoticon_suffix(raw_token: str, word: str) -> str:
    return _strip_trailing_punctuation(f"substr({raw_token}, length({word}) + 1)")


def _scores_sql(text: str, max_words: int) -> str:
    def sum_sql(term: str) -> str:
        return f"aggregate(units, 0L, (so_far, unit) -> so_far + {term})"

    def polarity_weight_sql(comparison: str) -> str:
        """Sum one polarity's weight. A token weighs its absolute valence plus one, so a neutral token weighs one."""
        token_weights = sum_sql(
            f"if(unit {comparison} 0, abs(unit) + bigint({FIXED_POINT_SCALE}), 0)"
        )
        return f"{token_weights} / {FIXED_POINT_SCALE} + if(score {comparison} 0, {rules.punctuation_boost(text)}, 0)"

    def proportion_sql(polarity: str) -> str:
        return f"round(ifnull(try_divide({polarity}, positive + neutral + negative), 0), 3) AS {polarity}"

    valence = f"if({_matches_any_phrase(['kind of'], 0, 1)} OR {_is_hedge(0, 1)} OR {_is_hedge(-1, 0)}, 0D, {_word_valence_sql()})"
    result = let(
        f"struct(score AS score, {proportion_sql('positive')}, {proportion_sql('neutral')}, {proportion_sql('negative')})",
        units=f"array_remove({rules.scaled_token_valences(valence)}, 0L)",
        score=rules.normalise_score(sum_sql("unit"), text),
        positive=polarity_weight_sql(">"),
        negative=polarity_weight_sql("<"),
        neutral="size(words) - size(units)",
    )
    return rules.bind_token_context(_tokenize_sql(text, max_words), result)


def _word_valence_sql() -> str:
    after_hedge = f"{_is_hedge(-2, -1)} OR {_is_hedge(-3, -2)}"
    after_least = f"{_matches_any_phrase(['least'], -1, -1)} AND NOT {_matches_any_phrase(['at', 'very'], -2, -2)}"
    return let(
        f"softened * if({after_least}, {NEGATION_FACTOR}D, 1D)",
        plain=rules.apply_modifiers(_apply_preceding_modifier()),
        softened=f"plain - if({after_hedge}, signum(plain) * {MODIFIER_STEP}D, 0D)",
    )


def _apply_preceding_modifier() -> str:
    def adjust_valence(step: float) -> str:
        boosted_step = f"({step}D + {rules.all_caps_boost('-distance')})"
        return f"value + signum(value) * {boosted_step} * {rules.modifier_weight('distance')}"

    never_so = ["never so", "never this"]
    after_so = f"{_matches_any_phrase(never_so, -3, -2)} OR {_matches_any_phrase(['so', 'this'], -1, -1)}"
    return f"""
        if(distance > i OR {lookup_valence(word_at('-distance'))} IS NOT NULL, value,
           CASE role WHEN 'booster' THEN {adjust_valence(MODIFIER_STEP)}
                     WHEN 'dampener' THEN {adjust_valence(-MODIFIER_STEP)}
                     ELSE value END
           * CASE WHEN distance = 2 AND {_matches_any_phrase(never_so, -2, -1)} THEN {NEVER_SO_FACTOR}D
                  WHEN distance = 3 AND ({after_so}) THEN {SO_FACTOR}D
                  WHEN role = 'negator' THEN {NEGATION_FACTOR}D
                  ELSE 1D END)"""


def _phrase(start: int, end: int) -> str:
    """Build SQL to join the tokens in an inclusive range of relative offsets by spaces; null if out of bounds."""
    return (
        "("
        + " || ' ' || ".join(word_at(offset) for offset in range(start, end + 1))
        + ")"
    )


def _is_hedge(start: int, end: int) -> str:
    return f"{lookup_modifier(_phrase(start, end))} <=> 'dampener'"


def _matches_any_phrase(phrases: Iterable[str], start: int, end: int) -> str:
    return f"ifnull({_phrase(start, end)} IN ({', '.join(map(repr, phrases))}), false)"


def _sql_map(valences: Mapping[str, float]) -> str:
    return (
        "map("
        + ", ".join(f"'{key}', {valence}D" for key, valence in valences.items())
        + ")"
    )
