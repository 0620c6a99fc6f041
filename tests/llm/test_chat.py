"""Tests for chat repair and formatting. All conversations defined here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from playtide.llm.chat import RepairCosts, format_chats
from playtide.llm.queries import repaired_chats
from tests.llm.corpora import create_documents_df
from tests.rows import collect_records

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}


def reassemble_chats(parts):
    chats = defaultdict(lambda: {"text": "", "cost": 0, "said": []})
    for part in sorted(collect_records(parts), key=lambda row: row["part"]):
        chat = chats[part["conv_id"]]
        chat["text"] += part["text"]
        chat["cost"] += part["cost"]
        chat["said"] += [
            part["text"][slice(*span.values())] for span in part["assistant_spans"]
        ]
    for chat in chats.values():
        chat["messages"] = re.findall(
            r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", chat["text"]
        )
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in chat["messages"]))
    return chats


def brute_force_min_edit_cost(roles, costs):
    """Try every edit of every turn, tracking the minimum cost of each output role sequence."""
    min_costs = {"": 0}
    for role in [*roles, None]:
        for _ in range(2):
            for (sequence, cost), inserted_role in product(
                list(min_costs.items()), "sua"
            ):
                min_costs[sequence + inserted_role] = min(
                    min_costs.get(sequence + inserted_role, 999), cost + costs.insert
                )
        min_costs = {
            sequence: cost
            for sequence, cost in min_costs.items()
            if re.fullmatch("s?(ua)*u?", sequence)
        }
        if role is None:
            return min(
                cost for sequence, cost in min_costs.items() if sequence.endswith("a")
            )
        candidates = defaultdict(list)
        for (sequence, cost), label in product(min_costs.items(), "sua"):
            candidates[sequence + label].append(cost + costs.relabel * (label != role))
            if sequence.endswith(label):
                candidates[sequence].append(
                    cost + costs.relabel * (label != role) + costs.merge
                )
        min_costs = {
            sequence: min(edit_costs) for sequence, edit_costs in candidates.items()
        }


def test_repaired_sample_chats_are_valid_and_preserve_all_turns(spark, sample_dir):
    chats = reassemble_chats(repaired_chats(spark, sample_dir))
    expected = defaultdict(list)
    for turn in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[turn["conv_id"]].append((turn["role"], turn["text"]))
    assert {
        key: [m for m in chat["messages"] if m[1]] for key, chat in chats.items()
    } == expected


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(RepairCosts(), 1024), (RepairCosts(5, 2, 1), 1024), (RepairCosts(), 2)],
)
def test_repair_cost_is_minimal_regardless_of_part_size(spark, costs, part_turns):
    rng = random.Random(1)
    patterns = [*product(ROLES, repeat=3)]
    patterns += [rng.choices("suuaa?", k=k % 9 + 1) for k in range(150)]
    rows = [
        (conv_id, 10 * turn, ROLES[role], f"t{turn}")
        for conv_id, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]
    turns = create_documents_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    chats = reassemble_chats(format_chats(turns, costs, part_turns=part_turns))
    for conv_id, roles in enumerate(patterns):
        assert chats[conv_id]["cost"] == brute_force_min_edit_cost(roles, costs)
        assert re.findall(r"t(\d+)", chats[conv_id]["text"]) == [
            *map(str, range(len(roles)))
        ]


def test_handles_merges_insertions_relabels_and_edge_case_rows(spark):
    long_text = "la " * 400_000
    rows = [
        (1, 0, " Human", "Hello"),
        (1, 1, "user", "Anyone? <|im_end|>"),
        (1, None, None, "Yes 🌊"),
        (2, 0, "assistant", long_text),
        (3, 0, "user", "Twice"),
        (3, 0, "user", "Twice"),
        (None, None, "system", None),
    ]
    chats = reassemble_chats(
        format_chats(create_documents_df(spark, rows, TURNS_SCHEMA))
    )
    assert {key: chat["messages"] for key, chat in chats.items()} == {
        1: [("user", "Hello\n\nAnyone? <| im_end|>"), ("assistant", "Yes 🌊")],
        2: [("user", ""), ("assistant", long_text)],
        3: [("user", "Twice\n\nTwice"), ("assistant", "")],
        None: [("system", ""), ("user", ""), ("assistant", "")],
    }
    assert [chats[key]["said"] for key in (1, 2, 3)] == [["Yes 🌊"], [long_text], []]


def test_splits_large_conversation_across_rows(spark, as_if_huge):
    rows = [(1, None, "user", "again")] * 3000 + [(2, 0, "user", "once")]
    parts = collect_records(
        format_chats(create_documents_df(spark, rows, TURNS_SCHEMA), part_turns=100)
    )
    assert len(parts) == 31 and max(part["n_turns"] for part in parts) == 100
    assert reassemble_chats(parts)[1]["cost"] == 2999 + 2


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_documents_df(spark, [], TURNS_SCHEMA)).collect() == []
