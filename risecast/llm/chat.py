"""Render conversations for training so that parsing recovers the original turns exactly.

Each turn is rendered, parsed back and compared with its source. A mismatch means that its content
conflicts with the template, so the next escape level is tried. Other text is left unescaped.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.functions.evaluation import bind, pushdown_barrier
from risecast.llm.corpus import text_or_empty
from risecast.operators.groups import route_hot_keys
from risecast.operators.long_windows import with_running_totals

# The opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# What to escape, least aggressive first: nothing, whole markers, or any character that starts one.
ESCAPE_LEVELS = ("nothing", "marks", "characters")


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``begin (opening text closing | other[0] role other[1] text other[2])*``.

    Escaping uses numeric entities such as ``&#91;``, so escaped text contains no markers.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.marks
        if any(
            a in b
            for i, a in enumerate(markers)
            for b in markers[:i] + markers[i + 1 :]
        ):
            raise ValueError("no control string may be part of another")
        if any(marker[0] in "&#;0123456789" for marker in markers):
            raise ValueError(
                "no control string may start with a character of the escapes"
            )
        if self.trained_role not in self.roles:
            raise ValueError(f"the template has no marks for {self.trained_role!r}")

    @property
    def marks(self) -> list[str]:
        return [
            self.begin,
            *(marker for pair in self.roles.values() for marker in pair),
            *self.other,
        ]

    @property
    def escaped_characters(self) -> list[str]:
        """Characters to escape, in order: the ampersand, then each marker's first character."""
        return ["&", *sorted({marker[0] for marker in self.marks})]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (zero-based ``start`` and
    ``length``, in code points, of each text of the trained role) and ``round_trip`` (whether parsing
    ``formatted`` recovers the source turns). Conversations with more than ``turns_per_part`` turns
    are split into parts, which bounds row size without dropping turns.

    Null texts and roles are treated as empty. Turns are ordered by number, nulls last, with ties
    broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, invalid UTF-8 is replaced with U+FFFD, and
    empty input produces empty output.
    """
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("number")
    )
    source = _turn_struct(
        *[F.make_valid_utf8(text_or_empty(name)) for name in ("role", "text")]
    )
    df = turns.select(
        "conv_id",
        F.struct(sort_key.alias("place"), source.alias("source")).alias("turn"),
    )

    def format_cold_keys(df: DataFrame) -> DataFrame:
        count = F.count("*").over(Window.partitionBy("conv_id").orderBy("turn"))
        return _assemble_parts(df.withColumn("count", count), template, turns_per_part)

    def format_hot_keys(df: DataFrame) -> DataFrame:
        keyed = df.withColumns({"key": F.struct("conv_id"), "one": F.lit(1)})
        numbered = with_running_totals(keyed, ["key"], F.col("turn"), {"count": "one"})
        return _assemble_parts(numbered, template, turns_per_part)

    return route_hot_keys(df, "conv_id", hot=format_hot_keys, cold=format_cold_keys)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a rendered string into an array of (``role``, ``text``), skipping malformed turns."""
    marker_pattern = "|".join(map(re.escape, template.marks))

    def parse_turn(tokens: Column, i: Column) -> Column:
        def matches_markers(markers: tuple[str, ...]) -> Column:
            lookahead = [
                F.get(tokens["marks"], i + offset) for offset in range(len(markers))
            ]
            return F.array(*lookahead) == F.lit(list(markers))

        first = F.get(tokens["contents"], i + 1)
        second = F.get(tokens["contents"], i + 2)
        turn = F.when(matches_markers(template.other), _turn_struct(first, second))
        for role, markers in template.roles.items():
            turn = turn.when(matches_markers(markers), _turn_struct(F.lit(role), first))
        return turn

    lexed = F.struct(
        F.regexp_extract_all(formatted, F.lit(marker_pattern), 0).alias("marks"),
        F.split(formatted, marker_pattern).alias("contents"),
    )
    parsed = bind(
        lexed, lambda lex: F.transform(lex["marks"], lambda _, i: parse_turn(lex, i))
    )
    return F.transform(
        F.array_compact(parsed),
        lambda turn: _turn_struct(
            unescape(turn["role"], template), unescape(turn["text"], template)
        ),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator between turns."""

    def extract_span(span: Column) -> Column:
        return unescape(formatted.substr(span["start"] + 1, span["length"]), template)

    return F.concat_ws("", F.transform(loss_spans, extract_span))


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    for character in reversed(template.escaped_characters):
        content = F.replace(
            content, F.lit(_to_numeric_entity(character)), F.lit(character)
        )
    return content


def _assemble_parts(
    numbered: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    opening, closing = template.roles[template.trained_role]
    rendered = numbered.select(
        "conv_id",
        "turn",
        F.floor((F.col("count") - 1) / turns_per_part).alias("part"),
        pushdown_barrier(_render_lossless(F.col("turn.source"), template)).alias(
            "rendered"
        ),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    length = F.length("rendered")
    end = F.sum(length).over(part_window.rowsBetween(Window.unboundedPreceding, 0))
    loss_span = F.struct(
        (len(template.begin) + end - length + len(opening)).cast("int").alias("start"),
        (length - len(opening) - len(closing)).alias("length"),
    )
    is_trained = F.col("turn.source.role") == template.trained_role
    spans = rendered.withColumns(
        {"end": end, "loss_span": F.when(is_trained, loss_span)}
    )
    record = F.struct("end", "rendered", "loss_span", "turn.source")
    parts = spans.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(record)).alias("all")
    )
    formatted = F.concat_ws("", F.lit(template.begin), "all.rendered")
    return parts.withColumn("formatted", formatted).select(
        "conv_id",
        "part",
        "formatted",
        F.array_compact("all.loss_span").alias("loss_spans"),
        (parse_turns(F.col("formatted"), template) == F.col("all.source")).alias(
            "round_trip"
        ),
    )


def _render_lossless(source: Column, template: ChatTemplate) -> Column:
    """Render a turn at the lowest escape level that round-trips. The highest level always does."""

    def check_round_trip(rendered: Column) -> Column:
        return F.when(parse_turns(rendered, template) == F.array(source), rendered)

    def try_escape_level(acc: Column, level: Column) -> Column:
        fields = F.array(source["role"], source["text"])
        escaped = F.transform(fields, lambda content: _escape(content, level, template))
        rendered = bind(escaped, lambda pair: _render(pair[0], pair[1], template))
        return F.coalesce(acc, bind(rendered, check_round_trip))

    rendered = F.aggregate(
        F.lit(list(ESCAPE_LEVELS)), F.lit(None).cast("string"), try_escape_level
    )
    return F.coalesce(rendered, F.raise_error("the chat template is ambiguous"))


def _render(role: Column, text: Column, template: ChatTemplate) -> Column:
    prefix, separator, suffix = map(F.lit, template.other)
    role_cases = [
        F.when(role == name, F.concat(F.lit(opening), text, F.lit(closing)))
        for name, (opening, closing) in template.roles.items()
    ]
    return F.coalesce(*role_cases, F.concat(prefix, role, separator, text, suffix))


def _escape(content: Column, level: Column, template: ChatTemplate) -> Column:
    def escape_tokens(tokens: list[str]) -> Column:
        escaped = content
        for tok in tokens:
            escaped = F.replace(
                escaped, F.lit(tok), F.lit(_to_numeric_entity(tok[0]) + tok[1:])
            )
        return escaped

    return (
        F.when(level == "marks", escape_tokens(template.marks))
        .when(level == "characters", escape_tokens(template.escaped_characters))
        .otherwise(content)
    )


def _to_numeric_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
