"""A chat template whose output is guaranteed to round-trip to the input turns.

The grammar is ``(start role "\\n" text end "\\n")*``. Rather than predicting what needs escaping,
the renderer parses its own output and escapes the first mismatched turn, repeating until all turns
match. Ordinary turns are therefore left unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn with the code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """The text does not follow the template's grammar."""


class ChatTemplate:
    """Delimits turns with ``start`` and ``end``. These and ``reserved`` are the control strings.

    A control string is escaped by inserting a backslash after its first character. Text that
    already has backslashes there gets one more, which makes escaping reversible. In a role,
    newlines and backslashes are escaped as well.
    """

    def __init__(
        self,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        reserved: Sequence[str] = ("<|endoftext|>",),
    ) -> None:
        self.start, self.end = start, end
        controls = [start, end, *reserved]
        if any(len(control) < 2 or {"\\", "\n"} & set(control) for control in controls):
            raise ValueError(
                "control strings need two characters, and no backslash or line break"
            )
        if sum(inner in outer for inner in controls for outer in controls) > len(
            controls
        ):
            raise ValueError("no control string may contain another")
        splits = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._control = re.compile("|".join(head + tail for head, tail in splits))
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in splits)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in splits)
        )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Return the rendered text, its parsed turns and the number of escaped turns."""
        rendered = [self._marked(turn) for turn in turns]
        escaped = set()
        verified: list[ParsedTurn] = []
        while True:
            text = "".join(rendered)
            self._verify_further(text, turns, verified)
            if (mismatch_idx := len(verified)) == len(turns):
                return text, verified, len(escaped)
            if mismatch_idx in escaped:
                raise ChatSyntaxError(
                    "the control strings overlap, so this turn cannot be escaped"
                )
            escaped.add(mismatch_idx)
            rendered[mismatch_idx] = self._marked(self._escape(turns[mismatch_idx]))

    def parse(self, text: str, position: int = 0) -> Iterator[ParsedTurn]:
        """Parse turns from left to right, without backtracking."""
        while position < len(text):
            role_start = position + len(self.start)
            end_match = self._control.search(text, role_start)
            if not text.startswith(self.start, position):
                raise ChatSyntaxError(f"no turn starts at {position}")
            if not end_match or not text.startswith(self.end + "\n", end_match.start()):
                raise ChatSyntaxError(f"the turn at {position} is not closed")
            role, newline, body = text[role_start : end_match.start()].partition("\n")
            if not newline:
                raise ChatSyntaxError(f"the turn at {position} has no role line")
            turn = Turn(self.unescape(_unescape_line(role)), self.unescape(body))
            yield ParsedTurn(turn, end_match.start() - len(body), end_match.start())
            position = end_match.end() + 1

    def unescape(self, content: str) -> str:
        """Restore a turn's original text by unescaping its control strings."""
        return (
            self._escaped.sub(lambda match: match[0][0], content)
            if "\\" in content
            else content
        )

    def _escape(self, turn: Turn) -> Turn:
        role, text = (self._to_escape.sub(r"\g<0>\\", content) for content in turn)
        return Turn(role.replace("\\", "\\\\").replace("\n", "\\n"), text)

    def _marked(self, turn: Turn) -> str:
        return f"{self.start}{turn.role}\n{turn.text}{self.end}\n"

    def _verify_further(
        self, text: str, turns: Sequence[Turn], verified: list[ParsedTurn]
    ) -> None:
        """Extend ``verified`` in place, stopping at the first turn that fails to round-trip."""
        position = verified[-1].end + len(self.end) + 1 if verified else 0
        try:
            for expected, parsed in zip(
                turns[len(verified) :], self.parse(text, position)
            ):
                if parsed.turn != expected:
                    return
                verified.append(parsed)
        except ChatSyntaxError:
            return


def _unescape_line(line: str) -> str:
    return "\\".join(part.replace("\\n", "\n") for part in line.split("\\\\"))
