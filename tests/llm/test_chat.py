"""Tests for chat formatting and auditing. All chat turns here are synthetic."""

import hashlib
from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest

from stopwise.llm import chat
from stopwise.llm.chat import (
    ChatTemplate,
    TurnMarkers,
    audit_formatting,
    format_and_audit,
    format_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, stored, with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_rows

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def expected_digests(turns) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    rows = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        turns_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        rows.append((conv_id, len(conv_turns), turns_sha, len(loss_text), loss_sha))
    return rows


def test_formats_conversation_into_expected_segments(spark):
    turns_df = create_df(
        spark,
        [(1, 7, "assistant", "</s>a\\b"), (1, 2, "user", "[INST] hi <")],
        TURN_SCHEMA,
    )
    segments_df = format_conversations(turns_df)
    assert sorted(collect_rows(segments_df, "segment_no", "text", "loss", "state")) == [
        (0, "<s>[INST]", False, "asked"),
        (1, "[\\INST] hi <\\", False, "asked"),
        (2, "[/INST]", False, "asked"),
        (3, "[REPLY]", False, "answered"),
        (4, "<\\/s>a\\\\b", True, "answered"),
        (5, "</s>", False, "answered"),
    ]
    assert collect_rows(
        audit_formatting(segments_df), "loss_chars", "formatted_chars", "well_formed"
    ) == [(7, 49, True)]


def test_sample_and_adversarial_turns_round_trip(spark, sample_dir):
    rng = Random(1)
    controls = ChatTemplate().control_strings()
    fragments = [
        *controls,
        *(control[:-1] for control in controls),
        *(control[1:] for control in controls),
        *"\\<[\n$é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=4)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "system", "tool", "[/ROLE]", "", None]
    turns = [
        (
            rng.choice([None, *range(-30, 0)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    turns += turns[-20:] + stored(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    segments_df = format_conversations(
        with_clashing_columns(create_df(spark, turns, TURN_SCHEMA))
    )
    assert_same_rows(
        audit_formatting(segments_df).drop("formatted_chars", "well_formed"),
        expected_digests(turns),
    )
    bodies = collect_rows(segments_df.where("part = 'text'"), "text")
    assert not any(control in text for control in controls for text, in bodies)


def test_state_machine_carries_state_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_TASK", 2)

    def make_conversation(conv_id, num_turns, invalid_turn=None):
        roles = [
            "user" if turn % 2 == 0 or turn == invalid_turn else "assistant"
            for turn in range(num_turns)
        ]
        return [(conv_id, turn, role, "same") for turn, role in enumerate(roles)]

    turns = [
        *make_conversation(None, 300),
        *make_conversation(1, 3),
        *make_conversation(2, 900, invalid_turn=401),
        *make_conversation(3, 2),
        *[(4, 0, "user", "copy")] * 500,
    ]
    segments_df = format_conversations(
        create_df(spark, turns, TURN_SCHEMA).repartition(4)
    ).where("part = 'text'")
    valid_turn_counts = {None: 300, 1: 3, 2: 401, 3: 2, 4: 1}
    expected = [
        (
            conv_id,
            turn_no,
            ("asked", "answered")[turn_no % 2] if turn_no < num_valid else None,
        )
        for conv_id, num_valid in valid_turn_counts.items()
        for turn_no in range(sum(turn[0] == conv_id for turn in turns))
    ]
    assert_same_rows(segments_df.select("conv_id", "turn_no", "state"), expected)
    assert (
        segments_df.where("conv_id = 2")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("turns_per_task", [8, 10_000])
def test_format_and_audit_round_trips_short_and_long_conversations(
    spark, as_if_large, monkeypatch, turns_per_task
):
    monkeypatch.setattr(chat, "TURNS_PER_TASK", turns_per_task)
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *ChatTemplate().control_strings()]
    turns = [
        (conv_id, turn, ("user", "assistant")[turn % 2], rng.choice(texts))
        for conv_id, num_turns in [(None, 5), (-1, 400), *enumerate(range(1, 12))]
        for turn in range(num_turns)
    ]
    audit_df = format_and_audit(
        create_df(spark, rng.sample(turns, len(turns)), TURN_SCHEMA).repartition(4)
    )
    assert_same_rows(
        audit_df.drop("formatted_chars", "well_formed"), expected_digests(turns)
    )


def test_custom_template_sets_markers_loss_mask_and_transitions(spark):
    template = ChatTemplate(
        begin="",
        markers={
            "tool": TurnMarkers("<|tool|>", "<|end|>"),
            "assistant": TurnMarkers("<|bot|>", "<|end|>", True, True),
        },
        transitions={"start": {"tool": "start", "assistant": "done"}, "done": {}},
        final_states=("done",),
    )
    turns_df = create_df(
        spark,
        [(1, 0, "tool", "<|end|>"), (1, 1, "tool", "b"), (1, 2, "assistant", "c")],
        TURN_SCHEMA,
    )
    segments_df = format_conversations(turns_df, template)
    assert sorted(collect_rows(segments_df.where("loss"), "segment_no", "text")) == [
        (7, "c"),
        (8, "<|end|>"),
    ]
    assert collect_rows(
        audit_formatting(segments_df, template), "n_turns", "well_formed"
    ) == [(3, True)]


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "\\n"},
        {"final_states": ("nowhere",)},
        {"other_role": ("[INST]x", "[a]", "[b]")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(ChatTemplate(), **change)


def test_empty_input(spark):
    assert audit_formatting(
        format_conversations(create_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
    assert format_and_audit(create_df(spark, [], TURN_SCHEMA)).isEmpty()
