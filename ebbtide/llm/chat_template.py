"""Chat turn markers, and escaping that prevents message text from being parsed as a marker."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

# Opening and closing turn markers for the standard roles.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format, each of which should map to a single special token.

    In message text and role names, backslashes are doubled and a backslash is inserted after the
    first character of each control string. This prevents text from ending its own turn or
    injecting another.

    Attributes:
        begin: the marker that starts a window.
        roles: the opening and closing markers for each role.
        other: fallback markers for any other role, placed before the role name, before the text
            and after the text.
        learn_closers: whether the loss mask also covers the closing marker of each turn it
            includes, which teaches the model when to stop.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learn_closers: bool = False

    def __post_init__(self):
        openers = [
            self.begin,
            self.other[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError(f"Each role needs an opening marker of its own: {openers}")
        for left, right in product(self.controls, repeat=2):
            if len(left) < 2 or _ESCAPE in left:
                raise ValueError(
                    f"{left!r} is too short to be escaped, or holds a backslash"
                )
            overlaps = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if overlaps or (left != right and left in right):
                raise ValueError(
                    f"{left!r} and {right!r} overlap, so turns could be misread"
                )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings."""
        markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted({self.begin, *self.other, *markers})

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no control strings."""
        doubled = text.replace(_ESCAPE, 2 * _ESCAPE)
        return self._control.sub(
            lambda match: f"{match[0][0]}{_ESCAPE}{match[0][1:]}", doubled
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Restore text escaped by :meth:`escape`."""
        return _ESCAPED.sub(r"\1", text) if _ESCAPE in text else text

    def markers(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap a turn's escaped text for ``role``."""
        if role in self.roles:
            return self.roles[role]
        role_prefix, text_prefix, closer = self.other
        return f"{role_prefix}{self.escape(role)}{text_prefix}", closer

    def split(self, window: str) -> list[str]:
        """Split a formatted window into markers (odd indices) and escaped text (even indices)."""
        return self._control.split(window)

    def turns(self, window: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted window."""
        role_by_opener = {opener: role for role, (opener, _) in self.roles.items()}
        parts = self.split(window)
        pairs = zip(parts[1::2], map(self.unescape, parts[2::2]))
        next(pairs)
        for opener, text in pairs:
            yield (
                (role_by_opener[opener], text)
                if opener in role_by_opener
                else (text, next(pairs)[1])
            )
            next(pairs)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")
