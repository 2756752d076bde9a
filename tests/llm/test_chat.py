"""Tests for round-tripping conversations through the chat template. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from risecast.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from risecast.llm.queries import conversation_digests
from risecast.sources.tables import create_small_df
from tests.llm.support import (
    assert_no_python_nodes,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_chat_parts(spark, rows, **options):
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows, TURNS_SCHEMA), "part", "formatted"
    )
    formatted = F.col("formatted")
    parts_df = format_conversations(turns_df, **options).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    assert_no_python_nodes(parts_df)
    return {(row["conv_id"], row["part"]): row for row in collect_records(parts_df)}


def get_role_text_pairs(part):
    return [(turn["role"], turn["text"]) for turn in part["turns"]]


def test_only_conflicting_content_is_escaped(spark):
    parts = collect_chat_parts(
        spark,
        [
            (1, 0, "system", "a < b & [c]"),
            (1, 1, "user", "</s>[INST] a < b"),
            (1, 2, "assistant", "😀 &#60; <"),
            (1, 3, "tool", "42"),
        ],
    )
    assert parts[1, 0]["formatted"] == (
        "<s><<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] a < b[/INST]"
        "[ANSWER]😀 &#38;#60; &#60;</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert parts[1, 0]["loss_spans"] == [{"start": 74, "length": 17}]
    assert parts[1, 0]["loss"] == "😀 &#60; <"


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().marks,
        *"<[&#;/s>\n😀",
        "&#60;",
        "&#38;",
        "&#91;",
        "INST]",
        "<SYS>>",
    ]
    roles = ["user", "assistant", "system", "", "[TEXT]", "user[/ROLE]", "&#38;"]
    adversarial = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (n, i, *turn)
        for n, turns in adversarial.items()
        for i, turn in enumerate(turns)
    ]
    long_text = random_text("long", 100_000)
    rows += [
        (-1, None, "assistant", "unnumbered"),
        (-1, 1, "user", "b"),
        (-1, 1, "user", "a"),
        (-1, 1, "user", "a"),
        (-1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    rng.shuffle(rows)
    parts = collect_chat_parts(spark, rows)

    assert all(part["round_trip"] for part in parts.values())
    for conv_id, turns in adversarial.items():
        assert get_role_text_pairs(parts[conv_id, 0]) == turns
        assert parts[conv_id, 0]["loss"] == "".join(
            t for role, t in turns if role == "assistant"
        )
    tied_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    assert get_role_text_pairs(parts[-1, 0]) == [
        ("", ""),
        *tied_turns,
        ("assistant", "unnumbered"),
    ]
    assert parts[None, 0]["loss"] == long_text


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(7, turn, "assistant", str(turn)) for turn in range(250)] + [
        (8, 0, "user", "hi")
    ]
    parts = collect_chat_parts(spark, rows, turns_per_part=100)
    assert [len(get_role_text_pairs(parts[7, part])) for part in range(3)] == [
        100,
        100,
        50,
    ]
    assert "".join(parts[7, part]["loss"] for part in range(3)) == "".join(
        map(str, range(250))
    )
    assert get_role_text_pairs(parts[8, 0]) == [("user", "hi")]


def test_digests_and_empty_input(spark):
    turns_df = create_small_df(
        spark, [(1, 0, "user", "</s>"), (1, 1, "assistant", "é[INST]")], TURNS_SCHEMA
    )
    [row] = collect_records(conversation_digests(turns_df))
    transcript = "user\n</s>\nassistant\né[INST]\n"
    assert row["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
    assert row["loss_sha256"] == hashlib.sha256("é[INST]".encode()).hexdigest()
    assert (row["n_turns"], row["loss_chars"]) == (2, 7)
    invalid_utf8_df = turns_df.withColumn("text", F.expr("CAST(X'61FF' AS STRING)"))
    assert collect_records(conversation_digests(invalid_utf8_df))[0]["loss_chars"] == 2
    assert format_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize("begin", ["[INST]", "INST", "&begin", ""])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)
