"""Render conversations as training text that is guaranteed to parse back to the original turns.

Each turn is rendered, parsed and compared with its source. A mismatch means the content conflicts
with the template grammar, so stricter escaping is applied until the round trip succeeds. Ordinary
text is left unchanged, and no content can end its turn early or inject another.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.expressions import let, null_to_empty
from tremora.operators import ordered
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

MAX_TURNS_PER_RECORD = 256


@dataclass(frozen=True)
class Template:
    """A chat template: ``begin``, then each turn's text between its role's markers in ``frames``.

    For a role not in ``frames``, the role name is written between the first two of the three
    ``named`` markers. Escaping uses HTML character references, e.g. ``<`` becomes ``&#60;``.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]

    def __post_init__(self) -> None:
        if any(inner in outer for inner, outer in permutations(self.markers, 2)):
            raise ValueError("no marker may be empty or part of another")
        if any(re.match(r"\d|.*[&#;]", marker, re.DOTALL) for marker in self.markers):
            raise ValueError("a marker must not look like part of an escape")
        if len({*self.frames.values(), self.named[1:]}) <= len(self.frames):
            raise ValueError("two roles share a frame")
        if any(
            self.named[0] in frame for frame in (*self.frames.values(), self.named[1:])
        ):
            raise ValueError("the marker before a role's name must have no other use")

    @property
    def markers(self) -> list[str]:
        """The template's distinct control strings, sorted."""
        role_markers = (marker for frame in self.frames.values() for marker in frame)
        return sorted({self.begin, *self.named, *role_markers})

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn as a struct of ``before``, ``body`` and ``after``.

        Uses the first escaping level that round-trips: no escaping, then complete markers and
        literal escape sequences, and finally every character that can start either.
        """
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def keep_if_valid(turn: Column) -> Column:
            return F.when(self._parse_turns(_concat_turn(turn)) == expected, turn)

        levels = (
            [],
            [*map(_escape_character, self._escaped), *self.markers],
            self._escaped,
        )
        attempts = (
            let(self._frame(role, text, reserved), keep_if_valid) for reserved in levels
        )
        return F.coalesce(
            *attempts, F.raise_error("a turn does not survive its round trip")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted record into an array of (``role``, ``text``) structs."""
        return self._parse_turns(F.substr(formatted, F.lit(len(self.begin) + 1)))

    def unescape(self, text: Column) -> Column:
        """Replace the template's escape sequences in ``text`` with the original characters."""
        return _replace_all(
            text, [(_escape_character(c), c) for c in reversed(self._escaped)]
        )

    @property
    def _escaped(self) -> list[str]:
        return ["&", *sorted({marker[0] for marker in self.markers})]

    def _frame(self, role: Column, text: Column, reserved: list[str]) -> Column:
        escapes = [
            (literal, _escape_character(literal[0]) + literal[1:])
            for literal in reserved
        ]
        name_opener, opener, closer = map(F.lit, self.named)
        prefix = F.concat(name_opener, _replace_all(role, escapes), opener)
        suffix = closer
        for name, frame in self.frames.items():
            prefix = F.when(role == name, frame[0]).otherwise(prefix)
            suffix = F.when(role == name, frame[1]).otherwise(suffix)
        body = _replace_all(text, escapes)
        return F.struct(
            prefix.alias("before"), body.alias("body"), suffix.alias("after")
        )

    def _parse_turns(self, formatted: Column) -> Column:
        """Parse left to right. Any marker ends the text; unknown marker pairs give a null role."""
        marker_re = "|".join(map(re.escape, self.markers))
        text_re = f"(?:[^{re.escape(''.join(self._escaped))}]++|(?!{marker_re}).)*+"
        prefix_re = f"(?s)(?:({re.escape(self.named[0])})({text_re}))?({marker_re})"
        max_marker_len = F.lit(max(map(len, self.markers)))

        def parse_turn(turn: Column) -> Column:
            prefix, name_opener, name, opener = (
                F.regexp_extract(turn, prefix_re, i) for i in range(4)
            )
            closer = F.regexp_extract(
                F.right(turn, max_marker_len), rf"(?:{marker_re})\z", 0
            )
            body = F.substr(
                F.left(turn, F.length(turn) - F.length(closer)), F.length(prefix) + 1
            )

            def resolve_role(frame: Column) -> Column:
                role = F.when(frame == "".join(self.named), self.unescape(name))
                for known_role, markers in self.frames.items():
                    role = role.when(frame == "".join(markers), known_role)
                return role

            role = let(F.concat(name_opener, opener, closer), resolve_role)
            return F.struct(role.alias("role"), self.unescape(body).alias("text"))

        turns = F.regexp_extract_all(
            formatted, F.lit(f"{prefix_re}{text_re}(?:{marker_re})"), 0
        )
        return F.transform(turns, parse_turn)


INSTRUCT_TEMPLATE = Template(
    begin="<s>",
    frames={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_conversations(
    turns_df: DataFrame,
    template: Template = INSTRUCT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_record: int = MAX_TURNS_PER_RECORD,
) -> DataFrame:
    """Build records of ``conv_id``, ``part``, ``n_parts``, ``formatted`` text and ``loss_spans``.

    The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Each span (zero-based ``start`` and ``length``, in code points) covers the text of
    one ``loss_role`` turn, excluding markers. Conversations with more than ``turns_per_record``
    rows are split into parts, which bounds the size of each aggregation group.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Null turns sort last, and ties are broken by role and text. Duplicate rows are kept.
    """
    message = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    messages_df = turns_df.select(
        F.struct("conv_id").alias("chat"), message.alias("said")
    )
    grouped_df = (
        _assign_parts(messages_df, turns_per_record)
        .groupBy("chat", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )

    def render_entry(message: Column) -> Column:
        rendered = template.render(message["role"], message["text"])
        return F.struct(message["role"].alias("role"), rendered.alias("rendered"))

    def add_span(acc: Column, entry: Column) -> Column:
        turn = entry["rendered"]
        start = acc["end"] + F.length(turn["before"])
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        spans = F.when(entry["role"] == loss_role, F.array_append(acc["spans"], span))
        end = acc["end"] + F.length(_concat_turn(turn))
        return F.struct(
            end.alias("end"), F.coalesce(spans, acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_acc = F.struct(
        F.lit(len(template.begin)).alias("end"), empty_spans.alias("spans")
    )
    formatted = F.concat_ws(
        "", F.lit(template.begin), F.transform("entries.rendered", _concat_turn)
    )
    return grouped_df.withColumn("entries", F.transform("turns", render_entry)).select(
        "chat.conv_id",
        "part",
        "n_parts",
        formatted.alias("formatted"),
        F.aggregate("entries", initial_acc, add_span)["spans"].alias("loss_spans"),
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: Template = INSTRUCT_TEMPLATE
) -> Column:
    """Return the unescaped text of each loss span in a record."""
    return F.transform(
        spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )


def _assign_parts(df: DataFrame, limit: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only conversations over ``limit`` rows need row numbers."""
    single_part = {"part": F.expr("0L"), "n_parts": F.expr("1L")}
    long_chats_df = materialize(
        df.groupBy("chat").count().filter(F.col("count") > limit)
    )
    if long_chats_df.isEmpty():
        return df.withColumns(single_part)
    joined_df = join_lookup(df, long_chats_df, ["chat"], "left")
    with_ids_df = joined_df.withColumn("row_no", F.monotonically_increasing_id())
    to_split_df = materialize(with_ids_df.filter("count IS NOT NULL"))
    ranked_df = ordered.scan(
        to_split_df, ["chat"], ["said", "row_no"], number=ordered.row_number()
    )
    split_df = ranked_df.selectExpr(
        *df.columns, f"(number - 1) div {limit}", f"ceil(count / {limit})"
    )
    return (
        joined_df.filter("count IS NULL")
        .drop("count")
        .withColumns(single_part)
        .union(split_df)
    )


def _concat_turn(turn: Column) -> Column:
    return F.concat(turn["before"], turn["body"], turn["after"])


def _escape_character(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
