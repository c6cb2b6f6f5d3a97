"""Chat template for losslessly formatting conversation turns as plain text."""

from __future__ import annotations

import re
from dataclasses import dataclass

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats each turn as ``role_start`` role ``role_end`` text ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker or ``reserved`` string, as in ``<\/s>``. This prevents text from closing its turn or injecting another.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ()
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError(
                "control strings must differ, have two characters or more and hold no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that delimit a turn, in order."""
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.markers + self.reserved
        ]
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        *turns, trailing_text = formatted.split(self.turn_end)
        if trailing_text or not all(turn.startswith(self.role_start) for turn in turns):
            raise ValueError("the text does not consist of whole turns")
        fields = (
            turn.removeprefix(self.role_start).split(self.role_end) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in fields]
