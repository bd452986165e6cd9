"""Round-trip rendering and parsing of the ChatML template.

    chat = turn*
    turn = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Neither role nor text may contain a control token. In text, a control token is escaped with a backslash
after its ``<``, and one that already looks escaped gets an extra backslash. Roles are escaped by percent-encoding.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

_CONTROL_TOKEN_PATTERN = re.compile(r"<\|im_(?:start|end)\|>")
_ESCAPE_PATTERN = re.compile(r"<(?=\\*+\|im_(?:start|end)\|>)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*+\|im_(?:start|end)\|>)")


class ChatSyntaxError(ValueError):
    """Raised when text does not match the ChatML template."""


class ParsedTurn(NamedTuple):
    """A turn's unescaped role and text, with the offsets of its text in the rendered chat."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def parse(chat: str) -> list[ParsedTurn]:
    """Parse a chat into turns from left to right, without backtracking."""
    turns = []
    position = 0
    control_tokens = _CONTROL_TOKEN_PATTERN.finditer(chat)
    while position < len(chat):
        opening = next(control_tokens, None)
        closing = next(control_tokens, None)
        if closing is None or (opening.start(), opening[0], closing[0]) != (
            position,
            OPEN,
            CLOSE,
        ):
            raise ChatSyntaxError(f"no whole turn at {position}")
        role, newline, text = chat[opening.end() : closing.start()].partition("\n")
        if not newline or not chat.startswith("\n", closing.end()):
            raise ChatSyntaxError(f"the turn at {position} lacks a line feed")
        turns.append(
            ParsedTurn(
                unquote(role),
                unescape(text),
                closing.start() - len(text),
                closing.start(),
            )
        )
        position = closing.end() + 1
    return turns


def _round_trips(chat: str, turns: Sequence[tuple[str, str]]) -> bool:
    try:
        return [(turn.role, turn.text) for turn in parse(chat)] == list(turns)
    except ChatSyntaxError:
        return False


def _render_turn(role: str, text: str) -> str:
    """Render a turn, escaping only as needed to round-trip: first the text, then also the role."""
    if _round_trips(raw_turn := f"{OPEN}{role}\n{text}{CLOSE}\n", [(role, text)]):
        return raw_turn
    escaped_text = _ESCAPE_PATTERN.sub(r"<\\", text)
    if _round_trips(
        escaped_turn := f"{OPEN}{role}\n{escaped_text}{CLOSE}\n", [(role, text)]
    ):
        return escaped_turn
    return f"{OPEN}{quote(role)}\n{escaped_text}{CLOSE}\n"


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[ParsedTurn]]:
    """Render (role, text) pairs, verify that they round-trip, and return the chat and its parsed turns."""
    chat = "".join(_render_turn(role, text) for role, text in turns)
    parsed_turns = parse(chat)
    if [(turn.role, turn.text) for turn in parsed_turns] != list(turns):
        raise ChatSyntaxError("the chat does not read back as its turns")
    return chat, parsed_turns
