r"""Parse a byte-level regular expression into a syntax tree, limited to what a finite automaton can match.

Only groups, alternations and quantifiers are parsed here. Single atoms such as ``[^\s"]`` are delegated to ``re``.
"""

import re
from collections import deque
from typing import NamedTuple

_TOKEN = re.compile(
    rb"""(?P<refused> \\[1-9AbBZz] | [$^] | \(\?(?!P<|[ais-]*[:)]) )
       | \(\?(?P<flags>[ais]+)\)
       | (?P<open> \( (?: \?P<\w+> | \?(?P<added>[ais]*) -? (?P<removed>[is]*) : )? )
       | (?P<close> \) ) | (?P<bar> \| )
       | (?P<repeat> [*+?] | \{ (?: \d+ | \d*,\d* ) \} )
       | (?P<item> \[ \^?+ \]?+ (?: \\. | [^]\\] )* \] | \\ (?: x.. | 0[0-7]{0,2} | . ) | . )""",
    re.VERBOSE | re.DOTALL,
)
_COUNTS = {b"*": b"0,", b"+": b"1,", b"?": b"0,1"}
_ALL_BYTES = bytes(range(256))


class Alternation(NamedTuple):
    """Matches any one of ``sequences``."""

    sequences: list[list["Node"]]


class Repeat(NamedTuple):
    """Matches ``body`` between ``least`` and ``most`` times, with no upper bound if ``most`` is None."""

    body: "Node"
    least: int
    most: int | None


# A set is a character class: it matches any one of its bytes.
Node = Alternation | Repeat | set[int]


def parse_pattern(pattern: str) -> Alternation:
    """Parse a pattern into a syntax tree.

    Raises ``re.error`` if it is malformed, and ``ValueError`` if it uses a construct an automaton cannot support.
    """
    re.compile(pattern.encode())
    return _parse_alternation(deque(_TOKEN.finditer(pattern.encode())), set())


def _parse_alternation(tokens: deque[re.Match], flags: set[int]) -> Alternation:
    """Consume and parse tokens up to the end of the current group."""
    sequences = [sequence := []]
    while tokens and (kind := (token := tokens.popleft()).lastgroup) != "close":
        if kind == "item":
            sequence.append(
                set(
                    b"".join(
                        re.findall(b"(?%s:%s)" % (bytes(flags), token[0]), _ALL_BYTES)
                    )
                )
            )
        elif kind == "open":
            sequence.append(
                _parse_alternation(
                    tokens,
                    flags.union(token["added"] or b"").difference(
                        token["removed"] or b""
                    ),
                )
            )
        elif kind == "bar":
            sequences.append(sequence := [])
        elif kind == "flags":
            flags = flags.union(token["flags"])
        elif kind == "repeat" and not isinstance(sequence[-1], Repeat):
            bounds = _COUNTS.get(token[0], token[0][1:-1]).split(b",")
            sequence[-1] = Repeat(
                sequence[-1],
                int(bounds[0] or 0),
                int(bounds[-1]) if bounds[-1] else None,
            )
        else:
            raise ValueError(
                f"Anchors, look-arounds, back references and lazy repeats are not supported: {token[0]}"
            )
    return Alternation(sequences)
