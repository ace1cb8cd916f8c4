"""Format conversations as training text with turn markers, a loss mask and role-order validation."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)

from stopwise.operators.ordering import null_safe_join, range_partition_and_sort
from stopwise.operators.sizing import group_sizes, find_hot_groups

TURNS_PER_TASK = 10_000

_ESCAPE = "\\"
_ORDER_PREFIX_CHARS = 64
_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "well_formed": pa.bool_(),
    }
)


class TurnMarkers(NamedTuple):
    """A turn's opening and closing markers, and whether its text and closing marker count towards the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers used to format turns and the allowed order of roles.

    ``transitions`` defines a finite-state machine as ``{state: {role: next_state}}``. The first key is the initial
    state, and a conversation is well formed if it ends in one of ``final_states``. A role missing from ``markers`` is
    formatted with the three strings of ``other_role``: the first two enclose the role name and the third ends the text.
    """

    begin: str = "<s>"
    markers: Mapping[str, TurnMarkers] = field(
        default_factory=lambda: {
            "system": TurnMarkers("<<SYS>>", "<</SYS>>"),
            "user": TurnMarkers("[INST]", "[/INST]"),
            "assistant": TurnMarkers("[REPLY]", "</s>", learn_text=True),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        controls = self.control_strings()
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        openings = [
            self.other_role[0],
            *(markers.opening for markers in self.markers.values()),
        ]
        if (
            sum(
                opening.startswith(prefix)
                for opening in openings
                for prefix in openings
            )
            > len(openings)
            or "" in openings
        ):
            raise ValueError(
                "Every role needs an opening marker that no other one starts with"
            )
        if not all(
            [*self.other_role, *(markers.closing for markers in self.markers.values())]
        ):
            raise ValueError("Every role needs a closing marker")
        referenced_states = {
            state for moves in self.transitions.values() for state in moves.values()
        } | set(self.final_states)
        if not self.transitions or not referenced_states <= set(self.transitions):
            raise ValueError("Every state must be listed in the transitions")

    def control_strings(self) -> list[str]:
        turn_markers = (
            marker for markers in self.markers.values() for marker in markers[:2]
        )
        return sorted({self.begin, *self.other_role, *turn_markers} - {""})

    def escaped(self, text: Column) -> Column:
        """Escape every control string in ``text``, including a partial one at the end of the text.

        A backslash is inserted after the first character of each match, and existing backslashes are doubled.
        """
        controls = self.control_strings()
        full_patterns = [rf"\Q{control}\E" for control in controls]
        prefix_patterns = {
            rf"\Q{control[:length]}\E\z"
            for control in controls
            for length in range(1, len(control))
        }
        first_chars = "".join(
            sorted({rf"\x{{{ord(control[0]):x}}}" for control in controls})
        )
        return regexp_replace(
            text,
            rf"(?s)(?=[\\{first_chars}])(?=\\|{'|'.join([*full_patterns, *sorted(prefix_patterns)])}).",
            r"$0\\",
        )

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation, read in arbitrary chunks."""
        before_role, after_role, after_text = map(re.escape, self.other_role)
        role_patterns = (
            f"{re.escape(markers.opening)}(.*?){re.escape(markers.closing)}"
            for markers in self.markers.values()
        )
        turn_pattern = re.compile(
            "|".join(
                [*role_patterns, f"{before_role}(.*?){after_role}(.*?){after_text}"]
            ),
            re.DOTALL,
        )
        roles = list(self.markers)
        buffer = ""
        position = len(self.begin)
        for chunk in chunks:
            buffer += chunk
            while match := turn_pattern.match(buffer, position):
                text_group = match.lastindex
                yield (
                    roles[text_group - 1]
                    if text_group <= len(roles)
                    else unescape_text(match[text_group - 1])
                ), unescape_text(match[text_group])
                position = match.end()
            buffer, position = buffer[position:], max(position - len(buffer), 0)
        if buffer:
            raise ValueError(f"Not a whole turn: {buffer[:80]!r}")


def unescape_text(text: str) -> str:
    """Reverse the escaping applied by :meth:`ChatTemplate.escaped`."""
    return re.sub(r"(?s)\\(.?)", r"\1", text) if _ESCAPE in text else text


def _build_transition_table(
    template: ChatTemplate, roles: list[str]
) -> list[list[int]]:
    """Build a ``[role][state]`` table of next states, with an extra role for unknown roles and an extra error state."""
    state_codes = {state: index for index, state in enumerate(template.transitions)}
    return [
        [
            state_codes.get(moves.get(role), len(state_codes))
            for moves in [*template.transitions.values(), {}]
        ]
        for role in [*roles, None]
    ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _summarise_ranges(
    batches: Iterator[pa.RecordBatch], moves: list[list[int]]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per range partition.

    Each row holds the first and last conversation ids, the last conversation's turn count within the range, and the
    state those turns end in for every possible start state.
    """
    for range_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        for index, (last_id, turns) in enumerate(groupby(rows, key=lambda row: row[1])):
            if index == 0:
                first_id = last_id
            end_states, turn_count = range(len(moves[0])), 0
            for _, _, role in turns:
                end_states, turn_count = [
                    moves[role][state] for state in end_states
                ], turn_count + 1
        summary = {
            "number": range_id,
            "first_id": first_id,
            "last_id": last_id,
            "turns": turn_count,
        }
        columns = {
            name: pa.array([value], pa.int64()) for name, value in summary.items()
        }
        yield pa.RecordBatch.from_pydict(columns | {"reached": pa.array([end_states])})


def _resolve_range_start_states(
    ranges_df: DataFrame, moves: list[list[int]]
) -> dict[int, tuple[int | None, int, int]]:
    """Map each range that starts mid-conversation to the conversation id, preceding turn count and start state."""
    summaries_df = ranges_df.select("_range", "conv_id", "role_code").mapInArrow(
        partial(_summarise_ranges, moves=moves),
        "number BIGINT, first_id BIGINT, last_id BIGINT, turns BIGINT, reached ARRAY<BIGINT>",
    )
    start_states, carry = {}, None
    for summary in sorted(summaries_df.collect(), key=lambda row: row.number):
        if carry and carry[0] == summary.first_id:
            start_states[summary.number] = carry
        _, turn_count, state = (
            carry if carry and carry[0] == summary.last_id else (None, 0, 0)
        )
        carry = summary.last_id, turn_count + summary.turns, summary.reached[state]
    return start_states


def _run_state_machine(
    batches: Iterator[pa.RecordBatch], moves: list[list[int]], entries: dict
) -> Iterator[pa.RecordBatch]:
    """Add each turn's index within its conversation (``turn_no``) and the ``state`` after that turn."""
    current_key, turn_no, state = None, 0, 0
    for batch in batches:
        results = np.zeros((2, len(batch)), dtype=np.int64)
        for index, (range_id, conv_id, role) in enumerate(
            _rows([batch.select(["_range", "conv_id", "role_code"])])
        ):
            if (range_id, conv_id) != current_key:
                current_key = (range_id, conv_id)
                entry = entries.get(range_id)
                _, turn_no, state = (
                    entry if entry and entry[0] == conv_id else (None, 0, 0)
                )
            state = moves[role][state]
            results[:, index] = turn_no, state
            turn_no += 1
        turns = batch.select(["conv_id", "role", "text"])
        yield turns.append_column("turn_no", results[0]).append_column(
            "state", results[1]
        )


def _turn_segments(template: ChatTemplate) -> Column:
    """Return an array column with a turn's opening, text and closing segments."""
    role = col("role")

    def lookup_by_role(attribute: str, default: Column) -> Column:
        cases = (
            when(role == name, getattr(markers, attribute))
            for name, markers in template.markers.items()
        )
        return coalesce(*cases, default)

    before_role, after_role, after_text = map(lit, template.other_role)
    opening = lookup_by_role(
        "opening", concat(before_role, template.escaped(role), after_role)
    )
    parts = {
        "opening": (
            concat(when(col("turn_no") == 0, template.begin).otherwise(""), opening),
            lit(False),
        ),
        "text": (
            template.escaped(col("text")),
            lookup_by_role("learn_text", lit(False)),
        ),
        "closing": (
            lookup_by_role("closing", after_text),
            lookup_by_role("learn_closing", lit(False)),
        ),
    }
    offset = col("turn_no") * len(parts)
    segments = (
        struct(
            (offset + index).alias("segment_no"),
            lit(part).alias("part"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (part, (text, loss)) in enumerate(parts.items())
    )
    return array(*segments)


def _format_turns(
    turns: DataFrame, template: ChatTemplate
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sorted segments of single-partition conversations, and those of multi-partition ones (or None)."""
    roles = sorted({role for moves in template.transitions.values() for role in moves})
    moves = _build_transition_table(template, roles)
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    role_code = coalesce(
        *(when(role == name, code) for code, name in enumerate(roles)), lit(len(roles))
    )
    cleaned_df = turns.select(
        col("conv_id").cast("bigint"),
        "turn",
        make_valid_utf8(role).alias("role"),
        make_valid_utf8(text).alias("text"),
        role_code.alias("role_code"),
    )
    tiebreakers = "role", substring("text", 1, _ORDER_PREFIX_CHARS), xxhash64("text")
    sort_keys = ["conv_id", asc_nulls_last("turn"), *tiebreakers]

    def format_sorted_turns(sorted_df: DataFrame, entries: dict) -> DataFrame:
        states_df = sorted_df.select(
            "_range", "conv_id", "role_code", "role", "text"
        ).mapInArrow(
            partial(_run_state_machine, moves=moves, entries=entries),
            "conv_id BIGINT, role STRING, text STRING, turn_no BIGINT, state BIGINT",
        )
        state = get(lit(list(template.transitions)), col("state").cast("int"))
        return states_df.select(
            "conv_id",
            "turn_no",
            "role",
            state.alias("state"),
            inline(_turn_segments(template)),
        )

    hot_keys_df = find_hot_groups(group_sizes(cleaned_df, ["conv_id"]), TURNS_PER_TASK)
    short_convs_df = (
        cleaned_df
        if hot_keys_df is None
        else null_safe_join(cleaned_df, hot_keys_df, ["conv_id"], "left_anti")
    )
    short_segments_df = format_sorted_turns(
        short_convs_df.repartition("conv_id")
        .sortWithinPartitions(sort_keys)
        .withColumn("_range", lit(0)),
        {},
    )
    if hot_keys_df is None:
        return short_segments_df, None
    ranges_df = range_partition_and_sort(
        null_safe_join(cleaned_df, hot_keys_df, ["conv_id"], "left_semi"), sort_keys
    )
    return short_segments_df, format_sorted_turns(
        ranges_df, _resolve_range_start_states(ranges_df, moves)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as text segments, three rows per turn.

    Concatenating a conversation's ``text`` in ``segment_no`` order gives its training text, and ``loss`` is the loss
    mask. Each row also has the zero-based ``turn_no``, the ``role``, the ``part`` of the turn and the state machine's
    ``state`` after the turn. ``state`` is null from the first invalid transition onwards. Those rows are not dropped,
    so filter on ``state`` to train on only the valid prefix of each conversation.

    A null text or role is treated as empty, and a null ``turn`` sorts last. Ties on ``turn`` are broken by role, then
    the first 64 characters of the text, then the text's hash. Duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored.

    Turns are shuffled once. A conversation with more than ``TURNS_PER_TASK`` turns is range-partitioned across tasks.
    Each range reports its last conversation's end state for every possible start state, and these small summaries are
    chained to find the start state of the next range.
    """
    short_segments_df, long_segments_df = _format_turns(turns, template)
    return (
        short_segments_df
        if long_segments_df is None
        else short_segments_df.union(long_segments_df)
    )


def _digest_conversation(
    conv_id: int | None, segments: Iterator[tuple], template: ChatTemplate
) -> dict:
    stats = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()

    def iter_chunks() -> Iterator[str]:
        for _, text, loss, state in segments:
            stats["formatted_chars"] += len(text)
            stats["well_formed"] = state in template.final_states
            if loss:
                loss_text = unescape_text(text)
                stats["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
            yield text

    for role, text in template.parse(iter_chunks()):
        stats["n_turns"] += 1
        turns_hash.update(f"{role}\n{text}\n".encode())
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(conv_id, rows, template)
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0])
    )
    while chunk := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGESTS)


def _parse_and_digest(sorted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    return sorted_df.select("conv_id", "text", "loss", "state").mapInArrow(
        partial(_digest_batches, template=template),
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
        "formatted_chars BIGINT, well_formed BOOLEAN",
    )


def audit_formatting(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return one row of digests each, for validation against the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text included in the loss. ``formatted_chars`` is the total length, and
    ``well_formed`` is true if the state machine ended in a final state.

    Hashing is order-dependent, so each conversation is streamed through a single task, buffering one turn at a time.
    """
    return _parse_and_digest(
        segments_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment_no"
        ),
        template,
    )


def format_and_audit(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run :func:`format_conversations` and :func:`audit_formatting` to test a template without storing segments.

    Conversations are parsed in the task that formatted them, so only those that span tasks are shuffled again.
    """
    short_segments_df, long_segments_df = _format_turns(turns, template)
    digests_df = _parse_and_digest(short_segments_df, template)
    return (
        digests_df
        if long_segments_df is None
        else digests_df.union(audit_formatting(long_segments_df, template))
    )
