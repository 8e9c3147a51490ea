"""Chat template formatting, validated by round-trip parsing with this grammar:

    conversation = turn*
    turn         = OPENING role SEPARATOR text CLOSING "\\n"

Inside a role or text, a backslash escapes the next character if that is a backslash or the first character of a
delimiter. Any other backslash is literal. Each turn is rendered, parsed and compared with its source, using
progressively stronger escaping until the two match. Text that needs no escaping is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from afterclick.llm.relational import text_or_empty
from afterclick.llm.runtime import Record, map_groups

_PARTS_SCHEMA = (
    "conv_id long, section long, part long, n_turns long, n_escaped long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_escaped long"
)


class ChatSyntaxError(ValueError):
    """Raised when formatted text does not match the template's grammar."""


class Turn(NamedTuple):
    """A single message: the speaker's role and the message text."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a turn, and the roles whose text contributes to the training loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            delimiter and "\\" not in delimiter
            for delimiter in (self.opening, self.separator, self.closing)
        ):
            raise ValueError("a control string must not be empty or hold a backslash")

    @cached_property
    def _escapable(self) -> str:
        return (
            "["
            + re.escape("\\" + self.opening[0] + self.separator[0] + self.closing[0])
            + "]"
        )

    @cached_property
    def _reserved(self) -> Turn:
        """Regex patterns for the delimiters that must be escaped in the role and in the text."""
        text_pattern = f"{re.escape(self.closing)}|{re.escape(self.opening)}"
        return Turn(f"{re.escape(self.separator)}|{text_pattern}", text_pattern)

    def unescape(self, field: str) -> str:
        """Remove escaping from a role or text field."""
        return re.sub(rf"\\({self._escapable})", r"\1", field)

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse formatted text into turns, left to right without backtracking. Raises ``ChatSyntaxError``."""
        pos = 0
        while pos < len(formatted):
            role, pos = self._field(
                formatted,
                _consume_expected(formatted, pos, self.opening),
                self._reserved.role,
            )
            text, pos = self._field(
                formatted,
                _consume_expected(formatted, pos, self.separator),
                self._reserved.text,
            )
            pos = _consume_expected(formatted, pos, f"{self.closing}\n")
            yield Turn(role, text)

    def _field(self, formatted: str, start: int, reserved: str) -> tuple[str, int]:
        """Read from ``start`` to the next unescaped delimiter, returning the content and the delimiter's position."""
        for token in re.compile(rf"\\{self._escapable}|{reserved}").finditer(
            formatted, start
        ):
            if not token[0].startswith("\\"):
                return self.unescape(formatted[start : token.start()]), token.start()
        raise ChatSyntaxError(f"the turn at character {start} does not end")

    def render(self, turn: Turn) -> tuple[str, str, str, bool]:
        """Render a turn as ``(prefix, text, suffix, is_escaped)`` using the lowest escaping level that round-trips."""
        for role, text in self._escapings(turn):
            segments = (
                f"{self.opening}{role}{self.separator}",
                text,
                f"{self.closing}\n",
            )
            if self._parses_to("".join(segments), turn):
                return *segments, (role, text) != turn
        raise ChatSyntaxError("the template cannot carry this turn")

    def _escapings(self, turn: Turn) -> Iterator[Turn]:
        """Yield the turn at each escaping level: none, delimiters, also backslashes, then all escapable characters."""
        yield turn
        for extra in ("", r"|\\", f"|{self._escapable}"):
            yield Turn(
                *(
                    re.sub(f"(?={pattern}{extra})", r"\\", field)
                    for pattern, field in zip(self._reserved, turn)
                )
            )

    def _parses_to(self, formatted: str, turn: Turn) -> bool:
        try:
            return list(self.parse(formatted)) == [turn]
        except ChatSyntaxError:
            return False


def _consume_expected(formatted: str, pos: int, expected: str) -> int:
    if not formatted.startswith(expected, pos):
        raise ChatSyntaxError(f"expected {expected!r} at character {pos}")
    return pos + len(expected)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``formatted`` text with its ``loss_spans``.

    A conversation normally produces one row. Very long ones are split at turn boundaries into *sections* of
    ``section_turns`` turn numbers, rendered by separate tasks, and then into *parts* of about ``part_chars``. To
    rebuild the text, concatenate the rows ordered by ``section`` (nulls last) and ``part``. Spans are end-exclusive
    code point offsets within the part.

    Every row is a turn, including duplicates. Turns are ordered by number (nulls last), then by role and text. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and an empty input gives an empty result.
    """
    rows = turns.select(
        col("conv_id").cast("long"),
        floor(col("turn") / section_turns).alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    render = partial(_render_section, template, part_chars)
    keys = ["conv_id", "section"]
    return map_groups(
        rows.repartition(*keys), keys, ["turn", "role", "text"], render, _PARTS_SCHEMA
    )


def _render_section(
    template: ChatTemplate, part_chars: int, key: tuple, rows: Iterator[Record]
) -> Iterator[Record]:
    conv_id, section = key
    for part in count():
        rendered, spans, length, n_escaped = [], [], 0, 0
        for row in rows:
            prefix, text, suffix, is_escaped = template.render(
                Turn(row["role"], row["text"])
            )
            if row["role"] in template.loss_roles:
                spans.append(
                    {
                        "start": length + len(prefix),
                        "end": length + len(prefix) + len(text),
                    }
                )
            rendered.append(prefix + text + suffix)
            length = length + len(rendered[-1])
            n_escaped = n_escaped + is_escaped
            if length >= part_chars:
                break
        if not rendered:
            return
        yield {
            "conv_id": conv_id,
            "section": section,
            "part": part,
            "n_turns": len(rendered),
            "n_escaped": n_escaped,
            "formatted": "".join(rendered),
            "loss_spans": spans,
        }


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of audit digests per conversation, using only the formatted text and loss masks.

    ``turns_sha256`` hashes each parsed role and text, both followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text inside the loss spans. SHA-256 is sequential, so a conversation's parts are streamed
    through a single task, one part in memory at a time.
    """

    def compute_digests(
        conv_id: int | None, rows: Iterator[Record]
    ) -> Iterator[Record]:
        turns_hash, loss_hash = sha256(), sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_escaped"), 0
        )
        for row in rows:
            for role, text in template.parse(row["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in row["loss_spans"]:
                text = template.unescape(row["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
            totals["formatted_chars"] += len(row["formatted"])
            totals["n_escaped"] += row["n_escaped"]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }

    sort_cols = [col("section").asc_nulls_last(), "part"]
    return map_groups(
        parts.repartition("conv_id"),
        ["conv_id"],
        sort_cols,
        compute_digests,
        _DIGESTS_SCHEMA,
    )
