"""A chat template whose output can be parsed back losslessly, regardless of turn content."""

import re
from collections.abc import Sequence
from typing import NamedTuple

_BOS_TOKEN = "<s>"
# Opening and closing delimiters per role. Any other role is rendered as ``[ROLE] name [TEXT] text [/ROLE]``.
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
_ROLES = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
_CONTROL_TOKEN_PATTERN = r"</?s>|\[/?(?:SYS|INST|REPLY|ROLE|TEXT)\]"

_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_CHARACTERS = {entity: character for character, entity in _ENTITIES.items()}
_ENTITY_RE = re.compile("|".join(_CHARACTERS))
_UNSAFE_RE = re.compile(f"{_CONTROL_TOKEN_PATTERN}|{_ENTITY_RE.pattern}")
_TURN_RE = re.compile(
    rf"(?:{_BOS_TOKEN})?(?:({'|'.join(map(re.escape, _ROLES))})|\[ROLE\] (.*?) \[TEXT\] )(.*?)"
    r"(?: \[/(?:SYS|INST|ROLE)\]|</s>)",
    re.DOTALL,
)


class Turn(NamedTuple):
    """A single conversation turn: the speaker's role and the message text."""

    role: str
    text: str


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string, escaping any control tokens in the input."""
    parts = [_BOS_TOKEN]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"[ROLE] {escape(role)} [TEXT] ",
            " [/ROLE]",
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse_turns(rendered: str) -> list[Turn]:
    """Parse the original turns from the output of ``render``, or from any slice of it made of complete turns."""
    return [
        Turn(_ROLES.get(opening) or unescape(role), unescape(text))
        for opening, role, text in _TURN_RE.findall(rendered)
    ]


def escape(text: str) -> str:
    """Escape control tokens and existing escape entities by replacing their first character with an entity."""
    if not any(character in text for character in _ENTITIES):
        return text
    return _UNSAFE_RE.sub(lambda match: _ENTITIES[match[0][0]] + match[0][1:], text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return _ENTITY_RE.sub(lambda match: _CHARACTERS[match[0]], text)
