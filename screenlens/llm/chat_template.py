"""Serialize chat turns as text, escaping their content so it cannot be mistaken for a turn delimiter."""

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped by doubling every backslash and inserting a backslash after the first character of any
    delimiter or ``reserved`` string. Text from ``learned_roles`` is included in the training loss.
    """

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        suffixes = [control[1:] for control in self._controls]
        if (
            not all(suffixes)
            or first_chars & set("".join(suffixes))
            or "\\" in "".join(self._controls)
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one that only opens them."
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, escaped: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", escaped)

    def parts(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        return (
            self.turn_start + self.escape(role) + self.role_end,
            self.escape(text),
            self.turn_end,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        *turns, trailing_text = formatted.split(self.turn_end)
        fields = [
            turn.removeprefix(self.turn_start).split(self.role_end) for turn in turns
        ]
        if (
            trailing_text
            or not all(turn.startswith(self.turn_start) for turn in turns)
            or {*map(len, fields)} - {2}
        ):
            raise ValueError("The text does not follow the chat template.")
        return [(self.unescape(role), self.unescape(text)) for role, text in fields]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @cached_property
    def _unsafe(self) -> re.Pattern:
        first_char_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        ]
        return re.compile("|".join([r"\\", *first_char_patterns]))
