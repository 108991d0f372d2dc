r"""A chat template with a formal grammar, so rendered output can be validated by parsing it.

    chat = turn*
    turn = START role "\n" text END "\n"

Roles and texts must not contain markers or other control strings, and roles must not contain
newlines. The first character of each such occurrence is replaced with an escape sequence such as
`\x{3c}`. Text that already looks like an escape sequence has its backslash escaped the same way.
"""

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Turn(NamedTuple):
    """The role and text of a single chat message."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its text in the rendered chat."""

    turn: Turn
    start: int
    end: int


class RenderedChat(NamedTuple):
    """A rendered chat, its parsed turns, and the number of turns that required escaping."""

    text: str
    turns: list[ParsedTurn]
    escaped_turns: int


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers for a turn, plus the tokenizer's other reserved control strings."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")

    def __post_init__(self):
        if self.start in self.end or self.end in self.start:
            raise ValueError("neither marker may contain the other")
        if any(not control or "\n" in control for control in self._controls):
            raise ValueError("control strings must be on one line, and not empty")

    def render(self, turns: Sequence[Turn]) -> RenderedChat:
        """Render turns, escaping conflicting ones until the output round-trips exactly."""
        segments = [self._framed(*turn) for turn in turns]
        escaped_indices = set()
        while (parsed := self._recovered(chat := "".join(segments), turns)) is None:
            conflicts = {
                index
                for index, (segment, turn) in enumerate(zip(segments, turns))
                if index not in escaped_indices
                and self._recovered(segment, [turn]) is None
            }
            if not conflicts:
                raise ValueError(f"no escaping makes these turns readable under {self}")
            for index in conflicts:
                role, text = map(self.escape, turns[index])
                segments[index] = self._framed(
                    role.replace("\n", self._escapes["\n"]), text
                )
            escaped_indices |= conflicts
        return RenderedChat(chat, parsed, len(escaped_indices))

    def parse(self, chat: str) -> list[ParsedTurn]:
        """Parse a rendered chat into turns in one pass. Raises ValueError if it is malformed."""
        turns, position = [], 0
        while position < len(chat):
            role_start = position + len(self.start)
            end_match = self._marker.search(chat, role_start)
            if not (chat.startswith(self.start, position) and end_match):
                raise ValueError(f"no whole turn starts at {position}")
            role_end = chat.find("\n", role_start, end_match.start())
            if role_end < 0 or not chat.startswith(f"{self.end}\n", end_match.start()):
                raise ValueError(f"the turn at {position} is malformed")
            role = chat[role_start:role_end]
            text = chat[role_end + 1 : end_match.start()]
            turn = Turn(self.unescape(role), self.unescape(text))
            turns.append(ParsedTurn(turn, role_end + 1, end_match.start()))
            position = end_match.end() + 1
        return turns

    def escape(self, text: str) -> str:
        """Escape control strings and existing escape sequences. Reversed by `unescape`."""
        return self._conflict.sub(lambda match: self._escapes[match[0]], text)

    def unescape(self, text: str) -> str:
        """Decode escape sequences to restore the original text."""
        return self._escape.sub(lambda match: chr(int(match[0][3:-1], 16)), text)

    def _framed(self, role: str, text: str) -> str:
        return f"{self.start}{role}\n{text}{self.end}\n"

    def _recovered(
        self, chat: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(chat)
        except ValueError:
            return None
        return (
            parsed if [item.turn for item in parsed] == list(expected_turns) else None
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @functools.cached_property
    def _escapes(self) -> dict[str, str]:
        return {
            text[0]: f"\\x{{{ord(text[0]):x}}}"
            for text in (*self._controls, "\n", "\\")
        }

    @functools.cached_property
    def _marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @functools.cached_property
    def _escape(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._escapes.values())))

    @functools.cached_property
    def _conflict(self) -> re.Pattern:
        return re.compile(f"(?={self._marker.pattern}|{self._escape.pattern}).")
