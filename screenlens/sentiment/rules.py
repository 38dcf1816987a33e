"""Standard sentiment scoring rules, built as one SQL expression over a text's token array.

They follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media
Text" (ICWSM 2014). Each lexicon word starts at its valence. All caps intensify it, the three preceding tokens
boost, dampen or negate it, and a "but" shifts weight from the first clause to the second. The sum is amplified by
exclamation and question marks, then normalised to [-1, 1].

The SQL fragments below reference ``tokens``, their lowercase forms ``words`` and the current token index ``i``.
"""

from screenlens.sentiment.lexicon import lookup_modifier, lookup_valence
from screenlens.sentiment.tokens import (
    CONTRACTION,
    let,
    lowercase_tokens_sql,
    tokenize_sql,
)

# The model's empirical constants.
ALL_CAPS_BOOST = 0.733
MODIFIER_STEP = 0.293
MODIFIER_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALISATION_ALPHA = 15

# Valences have at most ten decimal places. Summing them as fixed-point integers lets opposite values cancel exactly.
FIXED_POINT_SCALE = "1e10D"


def score_sql(text: str) -> str:
    """Build SQL for a text column's score, rounded to four decimal places; null if the text is null."""
    scaled_sum = f"aggregate({scaled_token_valences(_word_valence_sql())}, 0L, (so_far, units) -> so_far + units)"
    return bind_token_context(tokenize_sql(text), normalise_score(scaled_sum, text))


def bind_token_context(tokens: str, body: str) -> str:
    """Wrap ``body`` with the SQL variable bindings that the rules depend on."""
    return let(
        body,
        tokens=tokens,
        words=lowercase_tokens_sql("tokens"),
        mixed_case=f"exists(tokens, token -> NOT {_is_all_caps('token')})",
        but_at="array_position(words, 'but') - 1",
    )


def word_at(offset: int | str) -> str:
    """Build SQL for the lowercase token at an offset from the current one; null if out of bounds."""
    return f"get(words, i + {offset})" if offset else "get(words, i)"


def all_caps_boost(offset: int | str = 0) -> str:
    """Build SQL for an all-caps token's boost, which applies only if the text is not entirely in caps."""
    return f"if(mixed_case AND {_is_all_caps(f'get(tokens, i + {offset})')}, {ALL_CAPS_BOOST}D, 0D)"


def modifier_role(word: str) -> str:
    """Classify a token as ``booster``, ``dampener``, ``negator`` or null. Unknown n't contractions are negators."""
    is_contraction = (
        f"contains({word}, {CONTRACTION}) AND {lookup_valence(word)} IS NULL"
    )
    return f"coalesce({lookup_modifier(word)}, if({is_contraction}, 'negator', NULL))"


def modifier_weight(distance: str) -> str:
    """Build SQL for the weight of a booster or dampener at the given distance from the word."""
    return f"element_at(array({', '.join(f'{weight}D' for weight in MODIFIER_WEIGHTS)}), {distance})"


def apply_modifiers(update_expr: str) -> str:
    """Build SQL for the current word's valence after applying its three preceding tokens, nearest first.

    ``update_expr`` computes the new valence from ``value`` and the preceding token's ``distance`` and ``role``.
    """
    initial_valence = let(
        f"valence + signum(valence) * {all_caps_boost()}",
        valence=lookup_valence(word_at(0)),
    )
    merge_expr = let(update_expr, role=modifier_role(word_at("-distance")))
    return f"aggregate(array(1, 2, 3), {initial_valence}, (value, distance) -> {merge_expr})"


def scaled_token_valences(valence: str) -> str:
    """Build a SQL array of fixed-point valences, weighted by side of the first "but"; 0 for tokens without one."""
    weight = f"CASE WHEN but_at IN (-1, i) THEN 1D WHEN i < but_at THEN {BEFORE_BUT}D ELSE {AFTER_BUT}D END"
    scaled_valence = f"bigint(rint({valence} * {weight} * {FIXED_POINT_SCALE}))"
    return f"transform(words, (word, i) -> if({lookup_valence('word')} IS NULL, 0L, {scaled_valence}))"


def punctuation_boost(text: str) -> str:
    """Build SQL for the magnitude that exclamation marks and repeated question marks add to the valence sum."""

    def count_char(char: str) -> str:
        return f"(octet_length({text}) - octet_length(replace({text}, '{char}')))"

    question_boost = f"CASE WHEN n > 3 THEN {MANY_QUESTIONS_GAIN}D WHEN n > 1 THEN n * {QUESTION_GAIN}D ELSE 0D END"
    return f"(least({count_char('!')}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_GAIN}D + {let(question_boost, n=count_char('?'))})"


def normalise_score(scaled_sum: str, text: str) -> str:
    """Build SQL to apply the punctuation boost to a fixed-point valence sum and normalise it to [-1, 1]."""
    return let(
        f"round(stressed / sqrt(stressed * stressed + {NORMALISATION_ALPHA}), 4)",
        total=f"{scaled_sum} / {FIXED_POINT_SCALE}",
        stressed=f"total + signum(total) * {punctuation_boost(text)}",
    )


def _is_all_caps(token: str) -> str:
    # The cheap equality check short-circuits the regex for nearly every token.
    return rf"(upper({token}) = {token} AND {token} RLIKE r'\A(?=\P{{IsLowercase}}*+\z).*?\p{{IsUppercase}}')"


def _word_valence_sql() -> str:
    step = f"signum(value) * {MODIFIER_STEP}D * {modifier_weight('distance')}"
    update_expr = f"""
        CASE role WHEN 'booster' THEN value + {step}
                  WHEN 'dampener' THEN value - {step}
                  WHEN 'negator' THEN value * {NEGATION_FACTOR}D
                  ELSE value END"""
    return apply_modifiers(update_expr)
