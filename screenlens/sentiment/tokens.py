"""SQL fragments for tokenizing text and binding intermediate values within a single expression."""

from screenlens.functions.text import NON_SPACE, SPACE

# A token is a run of at least two non-whitespace characters, excluding leading and trailing ASCII punctuation.
_TOKEN_EDGE_CHAR = rf"[^{SPACE}\p{{Punct}}]"
TOKEN_PATTERN = f"{_TOKEN_EDGE_CHAR}{NON_SPACE}*{_TOKEN_EDGE_CHAR}"

CONTRACTION = r"'n\'t'"


def tokenize_sql(text: str, pattern: str = TOKEN_PATTERN) -> str:
    """Build SQL to split a text into an array of tokens, preserving case."""
    return f"regexp_extract_all({text}, r'{pattern}', 0)"


def lowercase_tokens_sql(tokens: str) -> str:
    """Build SQL to lowercase an array of tokens so they match the lexicon's keys."""
    return f"transform({tokens}, token -> lower(token))"


def tokenize_lowercase_sql(text: str) -> str:
    """Build SQL to split a text into an array of lowercase tokens."""
    return lowercase_tokens_sql(tokenize_sql(text))


def let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and exposes it by name to later bindings and ``body``.

    A temporary column would not work: the optimizer may inline it into a lambda, where it would be recomputed for
    every token. Aggregating an empty array is the cheapest way to bind: the initial value goes to the finish lambda.
    """
    for name, value in reversed(bindings.items()):
        body = (
            f"aggregate(array(), {value}, (start, nothing) -> start, {name} -> {body})"
        )
    return body
