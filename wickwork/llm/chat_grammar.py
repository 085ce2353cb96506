"""Chat templates defined as grammars, with rendering and parsing implemented as column expressions.

    conversation = { turn }
    turn         = opening, role, separator, text, closing, trailer

Within a role or text, an escape sequence such as ``\\u{3c}`` represents the character with that code point. Only
the backslash and the first character of each control string have an escape sequence. Any other backslash is literal.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    octet_length,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wickwork.llm.markers import validate_markers

BACKSLASH = "\\"
ESCAPE_SEQUENCE_CHARS = "u{}0123456789abcdef"

# Escape levels: escape nothing, control strings only, or both control strings and literal escape sequences.
VERBATIM, CONTROLS, CONTROLS_AND_CODES = LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters of a chat format. ``reserved`` lists other strings that must be escaped, e.g. special tokens."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trailer: str = "\n"
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        validate_markers(self._role_controls)
        if any(
            control[0] in ESCAPE_SEQUENCE_CHARS or BACKSLASH in control
            for control in self._role_controls
        ):
            raise ValueError(
                f"no control string may hold a backslash or begin with one of {ESCAPE_SEQUENCE_CHARS}"
            )

    def escaped(self, role: Column, text: Column, level: int) -> Column:
        """Return a struct of ``role`` and ``text`` escaped at ``level``, one of ``LEVELS``."""
        return turn(
            self._escape(role, self._role_controls, level),
            self._escape(text, self._text_controls, level),
        )

    def unescaped(self, content: Column) -> Column:
        """Decode the escape sequences in ``content``. Backslashes are decoded last to avoid double unescaping."""
        return _replace_all(
            content,
            (
                (_escape_char(character), character)
                for character in reversed(self._coded)
            ),
        )

    def head(self, escaped_turn: Column) -> Column:
        """Render the header that precedes the text of an escaped turn."""
        return concat(lit(self.opening), escaped_turn["role"], lit(self.separator))

    def render(self, escaped_turn: Column) -> Column:
        return concat(
            self.head(escaped_turn),
            escaped_turn["text"],
            lit(self.closing + self.trailer),
        )

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation into structs of ``role`` and ``text`` in a single left-to-right pass.

        Every opening starts a turn; its first separator ends the role and its first closing ends the text.
        A malformed turn is null. The whole result is null if anything precedes the first turn.
        """
        raw_turns = F.slice(
            split(rendered, re.escape(self.opening)), 2, octet_length(rendered)
        )
        return when(
            (rendered == "") | rendered.startswith(self.opening),
            transform(raw_turns, self._parse_turn),
        )

    def _parse_turn(self, raw_turn: Column) -> Column:
        def parse_parts(parts: Column) -> Column:
            role, text = parts[0], get(parts, 1)
            is_valid = raw_turn == concat(
                role, lit(self.separator), text, lit(self.closing + self.trailer)
            )
            for control in self.reserved:
                is_valid &= ~raw_turn.contains(control)
            return when(is_valid, turn(self.unescaped(role), self.unescaped(text)))

        return bind_once(
            split(
                substring_index(raw_turn, self.closing, 1), re.escape(self.separator), 2
            ),
            parse_parts,
        )

    def _escape(self, content: Column, controls: Sequence[str], level: int) -> Column:
        to_escape = {
            VERBATIM: (),
            CONTROLS: controls,
            CONTROLS_AND_CODES: (*map(_escape_char, self._coded), *controls),
        }
        return _replace_all(
            content,
            ((token, _escape_char(token[0]) + token[1:]) for token in to_escape[level]),
        )

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.separator

    @property
    def _coded(self) -> tuple[str, ...]:
        return BACKSLASH, *sorted({control[0] for control in self._role_controls})


HEADINGS_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", "\n", reserved=("<|endoftext|>",)
)


def turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per reference."""
    return transform(array(value), func)[0]


def _escape_char(character: str) -> str:
    return f"{BACKSLASH}u{{{ord(character):x}}}"


def _replace_all(content: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        content = replace(content, lit(old), lit(new))
    return content
