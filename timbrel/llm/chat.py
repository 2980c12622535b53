"""Minimum-cost repair of conversation roles, and chat template rendering for training.

Conversations of any length are repaired in parts of bounded size. Each part of a long conversation
is first reduced to a matrix of transition costs between automaton states. The minimum-cost path
over those matrices fixes the boundary states, so each part can compute its section of the optimal
repair independently.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    trim,
    try_element_at,
)

from timbrel.llm.corpus import settle
from timbrel.llm.roles import (
    ASSISTANT,
    ROLES,
    START,
    UNKNOWN,
    RepairCosts,
    RoleAutomaton,
    compose_transitions,
)
from timbrel.operators.joins import filter_by_keys
from timbrel.operators.ordering import number_rows
from timbrel.session import arrow_schema

ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}

_TURN_FIELDS = ["unnumbered", "turn", "role", "text"]
_RESULT_SCHEMA = (
    "conv_id long, part int, n_turns int, n_merged int, n_relabelled int, n_inserted int, "
    "cost double, roles array<string>, text string, "
    "assistant_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, and the replacement that escapes their marker in message text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|"
    defused: str = "< |"


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Repair and render each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A valid conversation has an optional system message, then alternates between user and
    assistant, ending with the assistant. Turns are never dropped or reordered. A turn may be merged
    into the previous message or relabelled, and empty messages may be inserted, whichever minimises
    the total cost.

    Returns one row per conversation and ``part`` of ``turns_per_part`` turns (usually a single
    part), with turn and repair counts, the repair ``cost``, the ``roles`` of the messages that
    start in the part, the rendered ``text``, and ``assistant_spans``, the half-open character
    ranges to train on. Concatenating the parts' texts in order gives the full conversation.

    Turns are deduplicated and ordered by ``turn`` with nulls last, then by role and text. Roles are
    case-insensitive and resolved through ``ROLE_ALIASES``; null or unknown roles are always
    relabelled. Null text is treated as empty. Rows with a null ``conv_id`` are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    automaton = RoleAutomaton(costs)
    turns_df = turns.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        _role_index(col("role").cast("string")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    ).filter(col("conv_id").isNotNull())
    turn_counts = turns_df.groupBy("conv_id").count()
    long_ids = settle(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id")
    )

    sorted_turns = sort_array(collect_set(struct(*_TURN_FIELDS))).alias("turns")
    parts = (
        filter_by_keys(turns_df, long_ids, keep=False)
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    parts = _with_default_boundary_states(parts.withColumn("part", lit(0)))
    if not long_ids.isEmpty():
        numbered = number_rows(
            filter_by_keys(turns_df, long_ids).distinct(),
            "place",
            _TURN_FIELDS,
            ["conv_id"],
        )
        part = floor(col("place") / turns_per_part).cast("int").alias("part")
        long_parts = settle(numbered.groupBy("conv_id", part).agg(sorted_turns))
        part_costs = _compose_step_transitions(
            "turns.role", lambda role: automaton.turns[role]
        ).alias("costs")
        states = _compute_boundary_states(
            long_parts.select("conv_id", "part", part_costs),
            automaton,
            turns_per_part + 1,
        )
        parts = parts.unionByName(long_parts.join(states, ["conv_id", "part"]))
    repair_fn = partial(
        _repair_parts, automaton, template, arrow_schema(_RESULT_SCHEMA)
    )
    return parts.mapInArrow(repair_fn, _RESULT_SCHEMA)


def _role_index(role: Column) -> Column:
    names = {name: name for name in ROLES} | ROLE_ALIASES
    index_by_name = map_from_arrays(
        lit(list(names)), lit([ROLES.index(n) for n in names.values()])
    )
    return coalesce(try_element_at(index_by_name, lower(trim(role))), lit(UNKNOWN))


def _with_default_boundary_states(conversations: DataFrame) -> DataFrame:
    return conversations.withColumns(
        {"first": lit(START), "last": lit(None).cast("int")}
    )


def _compose_step_transitions(steps_col: str, get_transitions: Callable) -> Column:
    """Compose each list of steps in ``steps_col`` into a single transition cost matrix."""

    @arrow_udf("array<array<double>>")
    def compose_steps(step_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                compose_transitions(list(map(get_transitions, steps.as_py())))
                for steps in step_lists
            ]
        )

    return compose_steps(steps_col)


def _compute_boundary_states(
    parts: DataFrame, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Return each part's ``first`` and ``last`` state on its conversation's minimum-cost path.

    Parts are tree-reduced ``fan_in`` at a time, so that no task has to hold all of them.
    """

    @arrow_udf("array<struct<first: int, last: int>>")
    def split_path(
        costs: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        bounds = []
        for steps, first, last in zip(
            costs, first_states.to_pylist(), last_states.to_pylist()
        ):
            inner_states = automaton.cheapest_path(steps.as_py(), first, last)[:-1]
            bounds.append(list(pairwise([first, *inner_states, last])))
        return pa.array(
            bounds, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))
        )

    parent = floor(col("part") / fan_in).cast("int").alias("part")
    steps = sort_array(collect_list(struct("part", "costs")))["costs"].alias("steps")
    parents = settle(parts.groupBy("conv_id", parent).agg(steps))
    if parents.filter(col("part") > 0).isEmpty():
        parents = _with_default_boundary_states(parents)
    else:
        parent_costs = parents.select(
            "conv_id", "part", _compose_step_transitions("steps", list).alias("costs")
        )
        parents = parents.join(
            _compute_boundary_states(parent_costs, automaton, fan_in),
            ["conv_id", "part"],
        )
    children = parents.select(
        "conv_id", "part", posexplode(split_path("steps", "first", "last"))
    )
    return children.select(
        "conv_id", (col("part") * fan_in + col("pos")).alias("part"), "col.*"
    )


class _TranscriptBuilder:
    """Renders a transcript incrementally, leaving the latest message open for more text."""

    def __init__(self, template: ChatTemplate, speaker: int):
        self.template, self.speaker = template, speaker
        self.pieces = []
        self.roles = []
        self.spans = []
        self.length = 0

    def write(self, text: str, spoken: bool = True) -> None:
        start, self.length = self.length, self.length + len(text)
        self.pieces.append(text)
        if text and spoken and self.speaker == ASSISTANT:
            if self.spans and self.spans[-1][1] == start:
                start = self.spans.pop()[0]
            self.spans.append((start, self.length))

    def close(self) -> None:
        if self.speaker != START:
            self.write(self.template.closing)

    def open(self, *roles: int) -> None:
        for role in roles:
            self.close()
            self.speaker = role
            self.roles.append(ROLES[role])
            self.write(self.template.opening.format(role=ROLES[role]), spoken=False)


def _repair_part(automaton: RoleAutomaton, template: ChatTemplate, part: dict) -> dict:
    turns = part["turns"]
    transcript = _TranscriptBuilder(template, part["first"])
    steps = [automaton.turns[turn["role"]] for turn in turns]
    path = automaton.cheapest_path(steps, part["first"], part["last"])
    moves, cost = [], 0
    for turn, costs, role in zip(turns, steps, path):
        moves.append(move := automaton.moves[transcript.speaker][role])
        cost += costs[transcript.speaker][role]
        if move.merged:
            transcript.write(template.between_merged)
        else:
            transcript.open(*move.inserted, role)
        transcript.write(turn["text"].replace(template.marker, template.defused))
    if part["last"] is None:
        moves.append(ending := automaton.endings[transcript.speaker])
        cost += ending.cost
        transcript.open(*ending.inserted)
        transcript.close()
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(turns),
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(turn["role"] != role for turn, role in zip(turns, path)),
        "n_inserted": sum(len(move.inserted) for move in moves),
        "cost": cost,
        "roles": transcript.roles,
        "text": "".join(transcript.pieces),
        "assistant_spans": transcript.spans,
    }


def _repair_parts(
    automaton: RoleAutomaton,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            parts = batch[start : start + 256].to_pylist()
            repaired = [_repair_part(automaton, template, part) for part in parts]
            yield pa.RecordBatch.from_pylist(repaired, schema)
