"""Exact round-trip tests for chat formatting. All conversation turns are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tremora.llm import chat
from tremora.llm.corpus import CONVERSATIONS_SCHEMA
from tremora.sources.tables import create_small_dataframe

# Markers can form across a text/delimiter boundary here; only the final escaping level prevents it.
OVERLAPPING_MARKERS_TEMPLATE = chat.Template(
    "^", {"user": ("U:", "||"), "assistant": ("A:", "|A")}, ("R:", "=", "||")
)


def format_turns(spark, turns, **options):
    turns_df = create_small_dataframe(spark, turns, CONVERSATIONS_SCHEMA).repartition(3)
    turns_df = corpora.with_clashing_columns(turns_df, "part", "entry", "formatted")
    return chat.format_conversations(turns_df, **options)


def test_preserves_plain_text_and_escapes_markers(spark):
    turns = [
        (1, 2, "assistant", "a[0] < b && 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "say </s> or &#60; <b>"),
        (1, 3, "tool", "42"),
    ]
    (actual,) = format_turns(spark, turns).collect()
    assert actual.formatted == (
        "<s><<SYS>>Be brief.<</SYS>>[INST]say &#60;/s> or &#38;#60; <b>[/INST]"
        "[REPLY]a[0] < b && 😀</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [
        actual.formatted[start:][:length] for start, length in actual.loss_spans
    ] == ["a[0] < b && 😀"]


@pytest.mark.parametrize(
    "template",
    [chat.INSTRUCT_TEMPLATE, OVERLAPPING_MARKERS_TEMPLATE],
    ids=["instruct", "overlapping"],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = Random(0)
    fragments = [
        *template.markers,
        *"".join(template.markers),
        "&",
        "&#38;",
        "&#60;",
        "&#124;",
        "\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append([("user", "x<" * 200_000), ("assistant", "</s>||" * 20_000)])
    turns = [
        (n, k, *turn)
        for n, conversation in enumerate(conversations)
        for k, turn in enumerate(conversation)
    ]
    formatted = F.col("formatted")
    loss_texts_col = chat.extract_loss_texts(formatted, F.col("loss_spans"), template)
    actual = format_turns(spark, turns, template=template)
    actual = sorted(
        actual.select(
            "conv_id", formatted, template.parse(formatted), loss_texts_col
        ).collect()
    )

    marker_pattern = re.compile("|".join(map(re.escape, template.markers)))
    for conversation, (_, text, parsed, loss_texts) in zip(
        conversations, actual, strict=True
    ):
        assert parsed == conversation
        assert loss_texts == [
            content for role, content in conversation if role == "assistant"
        ]
        n_turn_markers = sum(
            2 if role in template.frames else 3 for role, _ in conversation
        )
        assert len(marker_pattern.findall(text)) == 1 + n_turn_markers


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 1, None, None),
        (None, None, "assistant", None),
    ]
    (actual,) = format_turns(spark, turns).select("conv_id", "formatted").collect()
    tied_turns = "[INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    assert actual == (None, f"<s>{tied_turns}[ROLE][SAYS][/ROLE][REPLY]</s>")


def test_splits_long_conversations_regardless_of_turn_numbers(spark):
    turns = [(None, 7, "user", text) for text in "aaaab"] + [
        (2, n, "user", "c") for n in (0, 999)
    ]
    formatted_df = format_turns(spark, turns, turns_per_record=2).orderBy(
        "conv_id", "part"
    )
    texts = chat.INSTRUCT_TEMPLATE.parse(F.col("formatted"))["text"]
    assert formatted_df.select("conv_id", "part", "n_parts", texts).collect() == [
        (None, 0, 3, ["a", "a"]),
        (None, 1, 3, ["a", "a"]),
        (None, 2, 3, ["b"]),
        (2, 0, 1, ["c", "c"]),
    ]


def test_empty_input_returns_no_records(spark):
    assert format_turns(spark, []).collect() == []


@pytest.mark.parametrize(
    "frame", [("<s>x", "y"), ("", "y"), ("a;", "y"), ("(", ")"), ("@", "y")]
)
def test_rejects_ambiguous_templates(frame):
    with pytest.raises(ValueError):
        chat.Template("<s>", {"user": frame}, ("@", "(", ")"))
