"""Pure-Python reference implementation of the full sentiment scoring rules for a single text."""

import math
import string

from screenlens.sentiment.full_rules import DAMPENING_PHRASES, EMOTICONS, IDIOMS


def normalise_total(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def add_magnitude(value: float, amount: float) -> float:
    return value + math.copysign(1, value) * amount if value else 0.0


def full_valence_sum(
    text: str, lexicon: list[tuple], keeps_listed: bool = True
) -> float:
    """Sum token valences and add punctuation emphasis. Only the full rules keep single-character lexicon tokens."""
    valences = EMOTICONS | {
        token: float(valence or 0) for token, kind, valence in lexicon if kind == "word"
    }
    kinds = {token: kind for token, kind, _ in lexicon}
    valences, raw_tokens, candidates = IDIOMS | valences, text.split(), []
    while raw_tokens:
        ngrams = {
            n: " ".join(raw_tokens[:n]).strip(string.punctuation) for n in (3, 2, 1)
        }
        ngram_size = next((n for n in (3, 2) if ngrams[n].lower() in IDIOMS), 1)
        candidates.append(
            raw_tokens[0]
            if ngram_size == 1 and raw_tokens[0].lower() in valences
            else ngrams[ngram_size]
        )
        del raw_tokens[:ngram_size]
    tokens = [
        token
        for token in candidates
        if len(token) > 1 or token.lower() in valences and keeps_listed
    ]
    words = [token.lower() for token in tokens]
    caps_boosts = [
        0.733 * (token.isupper() and not all(map(str.isupper, tokens)))
        for token in tokens
    ]

    def score_token(i: int) -> float:
        def get_phrase(first: int, last: int) -> str | None:
            return (
                " ".join(words[i + first : i + last + 1])
                if i + first >= 0 and i + last < len(words)
                else None
            )

        score = add_magnitude(valences[words[i]], caps_boosts[i])
        emphasis_factors = {
            2: get_phrase(-2, -1) in ("never so", "never this") and 1.5,
            3: (
                get_phrase(-3, -2) in ("never so", "never this")
                or get_phrase(-1, -1) in ("so", "this")
            )
            and 1.25,
        }
        for distance, weight in zip(range(1, i + 1), (1, 0.95, 0.9)):
            if (preceding_word := words[i - distance]) not in valences:
                kind = kinds.get(
                    preceding_word, "negator" if "n't" in preceding_word else None
                )
                if boost := {"booster": 0.293, "dampener": -0.293}.get(kind):
                    score = add_magnitude(
                        score, (boost + caps_boosts[i - distance]) * weight
                    )
                score *= emphasis_factors.get(distance) or (
                    -0.74 if kind == "negator" else 1
                )
        if {get_phrase(-2, -1), get_phrase(-3, -2)} & set(DAMPENING_PHRASES):
            score = add_magnitude(score, -0.293)
        if get_phrase(-1, -1) == "least" and get_phrase(-2, -2) not in ("at", "very"):
            score *= -0.74
        return score * (
            1 if "but" not in words else 0.5 if i < words.index("but") else 1.5
        )

    total = round(
        sum(score_token(i) for i, word in enumerate(words) if word in valences), 9
    )
    question_boost = [0, 0, 0.36, 0.54, 0.96][min(text.count("?"), 4)]
    return add_magnitude(total, min(text.count("!"), 4) * 0.292 + question_boost)
