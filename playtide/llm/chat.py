"""Format conversations for training after a minimum-cost repair of their role sequence.

A valid conversation has an optional system message, then alternating user and assistant messages,
ending with the assistant. This is modelled as an automaton whose state is the last speaker. Each
turn is a matrix of minimum edit costs between states, and the optimal repair is the shortest path
through those matrices.

The matrices compose under the min-plus product, so long conversations are split into parts. The
per-part products determine the boundary states, then each part is repaired and rendered separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.batches import map_rows
from playtide.llm.corpus import text_or_empty
from playtide.scale.joins import broadcast_if_small
from playtide.scale.ranking import with_rank
from playtide.scale.shared import cut_lineage

# Automaton states. When used as a turn's role, NOBODY means null or unknown.
NOBODY, SYSTEM, USER, ASSISTANT = _STATES = range(4)
_ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
}
_ALLOWED_TRANSITIONS = {
    NOBODY: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Roles of the empty messages needed to complete a conversation that ends in each state.
_CLOSING_ROLES = {
    NOBODY: (USER, ASSISTANT),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}
# Role of the sentinel turn that accounts for the cost of those messages.
_END_STATE = len(_STATES)

_RENDERED_SCHEMA = (
    "n_turns INT, n_messages INT, n_merged INT, n_relabelled INT, n_inserted INT, cost BIGINT, "
    "text STRING, assistant_spans ARRAY<STRUCT<start: INT, end: INT>>"
)


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting an empty one or relabelling."""

    merge: int = 1
    insert: int = 2
    relabel: int = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Message template, ChatML by default. ``escapes`` sanitizes special tokens in message text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "<| im_"),)


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render ``turns_df(conv_id, turn, role, text)``. No turn is dropped or reordered.

    Returns ``(conv_id, part, n_turns, n_messages, n_merged, n_relabelled, n_inserted, cost, text,
    assistant_spans)``. Each conversation produces one row per part of up to ``part_turns`` turns;
    concatenating the parts in order gives the full text. The spans mark assistant content as
    character offsets into the row's text.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null or unknown roles are relabelled, null text is treated as empty and long
    text is not truncated. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("A part needs room for two turns")
    automaton = _RepairAutomaton(costs, template)
    turns_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        _encode_role(turns_df["role"]).alias("role"),
        F.make_valid_utf8(text_or_empty(turns_df)).alias("text"),
    )
    sort_cols = turns_df.columns[1:]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    long_chats_df = cut_lineage(
        turns_df.groupBy("chat").count().filter(F.col("count") > part_turns)
    )
    max_turns = long_chats_df.agg(F.max("count")).first()[0]
    long_chats_df = broadcast_if_small(long_chats_df)

    parts_df = (
        turns_df.join(long_chats_df, "chat", "left_anti")
        .groupBy(
            "chat", F.lit(0).cast("long").alias("part"), F.lit(True).alias("is_last")
        )
        .agg(sorted_turns, F.lit(NOBODY).alias("entry"), F.lit(ASSISTANT).alias("exit"))
    )
    if max_turns:
        # Break ties by row ID so that many identical turns do not skew the sort into one task.
        indexed_df = turns_df.join(long_chats_df, "chat").withColumn(
            "row", F.monotonically_increasing_id()
        )
        long_parts_df = cut_lineage(
            with_rank(cut_lineage(indexed_df), ["chat"], [*sort_cols, "row"])
            .withColumn("part", F.expr(f"(rank - 1) DIV {part_turns}"))
            .groupBy(
                "chat",
                "part",
                F.expr(f"part = (count - 1) DIV {part_turns} AS is_last"),
            )
            .agg(sorted_turns)
        )
        matrix = map_rows(
            automaton.part_matrix, "ARRAY<DOUBLE>", "turns.role", "is_last"
        )
        costs_df = long_parts_df.select("chat", "part", matrix.alias("matrix"))
        states_df = _compute_boundary_states(
            costs_df, (max_turns - 1) // part_turns, part_turns
        )
        parts_df = parts_df.unionByName(long_parts_df.join(states_df, ["chat", "part"]))

    inputs = ("turns.role", "turns.text", "is_last", "entry", "exit")
    rendered_df = parts_df.withColumn(
        "out", map_rows(automaton.render, _RENDERED_SCHEMA, *inputs)
    )
    return rendered_df.select("chat.conv_id", "part", "out.*")


def _encode_role(role: Column) -> Column:
    normalized = F.lower(F.trim(role.cast("string")))
    cases = (
        F.when(normalized.isin(*aliases), code)
        for code, aliases in _ROLE_ALIASES.items()
    )
    return F.coalesce(*cases, F.lit(NOBODY))


def _compute_boundary_states(
    costs_df: DataFrame, last_part: int, fan_in: int
) -> DataFrame:
    """Find optimal ``entry`` and ``exit`` states per row of ``costs_df(chat, part, matrix)``."""
    matrices = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"]
    groups_df = cut_lineage(
        costs_df.groupBy("chat", F.expr(f"part DIV {fan_in} AS bundle"))
        .agg(matrices.alias("matrices"))
        .withColumnRenamed("bundle", "part")
    )
    if last_part < fan_in:
        groups_df = groups_df.withColumns(
            {"entry": F.lit(NOBODY), "exit": F.lit(ASSISTANT)}
        )
    else:
        matrix = map_rows(_min_plus_product, "ARRAY<DOUBLE>", "matrices").alias(
            "matrix"
        )
        states_df = _compute_boundary_states(
            groups_df.select("chat", "part", matrix), last_part // fan_in, fan_in
        )
        groups_df = groups_df.join(states_df, ["chat", "part"])
    path = map_rows(_find_min_cost_path, "ARRAY<INT>", "matrices", "entry", "exit")
    return (
        groups_df.select("chat", "part", path.alias("path"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("path") - 2)))
        .selectExpr(
            "chat", f"part * {fan_in} + i part", "path[i] entry", "path[i + 1] AS exit"
        )
    )


def _as_matrices(matrices: Sequence) -> np.ndarray:
    return np.asarray(matrices).reshape(-1, len(_STATES), len(_STATES))


def _min_plus_product(matrices: Sequence) -> list[float]:
    """Return the flattened min-plus product: the minimum total cost between each pair of states."""
    combined = reduce(
        lambda a, b: (a[:, :, None] + b).min(axis=1), _as_matrices(matrices)
    )
    return combined.ravel().tolist()


def _find_min_cost_path(matrices: Sequence, first: int, last: int) -> list[int]:
    """Return the states on a minimum-cost path from ``first`` to ``last``, including both."""
    min_costs = np.where(np.array(_STATES) == first, 0, np.inf)
    backpointers = []
    for matrix in _as_matrices(matrices):
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    path = [last]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


class _RepairAutomaton:
    """Weighted automaton that repairs role sequences for a given set of edit costs."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate):
        self._costs, self._template = costs, template
        # Cheapest edit per transition: the roles of empty messages to insert, or None to merge.
        self._ways: dict[tuple[int, int], tuple[int, ...] | None] = {}
        self._matrices = np.full((_END_STATE + 1, len(_STATES), len(_STATES)), np.inf)
        for state, speaker in product(_STATES, _ROLE_NAMES):
            edits = [(0, ())] * (speaker in _ALLOWED_TRANSITIONS[state])
            edits += [(costs.merge, None)] * (speaker == state)
            edits += [
                (costs.insert, (m,))
                for m in _ALLOWED_TRANSITIONS[state]
                if speaker in _ALLOWED_TRANSITIONS[m]
            ]
            if edits:
                cost, self._ways[state, speaker] = min(edits, key=lambda edit: edit[0])
                self._matrices[:_END_STATE, state, speaker] = cost + costs.relabel
                self._matrices[speaker, state, speaker] = cost
        for state, closing_roles in _CLOSING_ROLES.items():
            self._matrices[_END_STATE, state, ASSISTANT] = costs.insert * len(
                closing_roles
            )

    def part_matrix(self, roles: list[int], is_last: bool) -> list[float]:
        """Return a part's minimum repair cost for each pair of entry and exit states."""
        return _min_plus_product(self._matrices[roles + [_END_STATE] * is_last])

    def render(
        self, roles: list[int], texts: list[str], is_last: bool, first: int, last: int
    ):
        """Repair and render one part, leaving its last message open if another part follows."""
        template, costs = self._template, self._costs
        path = _find_min_cost_path(
            self._matrices[roles + [_END_STATE] * is_last], first, last
        )
        fragments, spans, position, state = [], [], 0, first
        n_messages = n_merged = n_relabelled = 0

        def write(text: str) -> None:
            nonlocal position
            fragments.append(text)
            position += len(text)

        def open_messages(*speakers: int) -> None:
            nonlocal n_messages, state
            for speaker in speakers:
                write(template.closing * (state != NOBODY))
                write(template.opening.format(role=_ROLE_NAMES[speaker]))
                n_messages, state = n_messages + 1, speaker

        for role, text, speaker in zip(
            roles, texts, path[1 : len(roles) + 1], strict=True
        ):
            n_relabelled += role != speaker
            if (inserted_roles := self._ways[state, speaker]) is None:
                n_merged += 1
                write(template.between_merged)
            else:
                open_messages(*inserted_roles, speaker)
            start = position
            write(
                reduce(lambda acc, escape: acc.replace(*escape), template.escapes, text)
            )
            if speaker == ASSISTANT and text:
                spans.append((start, position))
        if is_last:
            open_messages(*_CLOSING_ROLES[state])
            write(template.closing)

        n_inserted = n_messages + n_merged - len(roles)
        cost = (
            n_merged * costs.merge
            + n_relabelled * costs.relabel
            + n_inserted * costs.insert
        )
        return (
            len(roles),
            n_messages,
            n_merged,
            n_relabelled,
            n_inserted,
            cost,
            "".join(fragments),
            spans,
        )
