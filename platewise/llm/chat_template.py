"""The default chat template, which round-trips arbitrary text through `render` and `parse`.

A turn is rendered as `<turn><role>ROLE</role>TEXT</turn>` followed by a newline. In roles and texts, backslashes are
doubled and each of the four tags is escaped with a backslash after its `<`, so content cannot open or close a turn.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

_TAG_START = re.compile(r"<(?=/?(?:turn|role)>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and template tags in `text`."""
    return _TAG_START.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPED.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render the turns as a single string."""
    return "".join(
        f"<turn><role>{escape(role)}</role>{escape(text)}</turn>\n"
        for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    return [
        Turn(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]
