"""Test role repair against a brute-force search. All chat turns here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from starfold.llm import jobs
from starfold.llm.chat import format_chats
from starfold.llm.role_repair import ROLES, Repairer, RepairRules
from tests.llm.samples import read_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.S)


def brute_force_cost(input_roles, rules):
    """Return the minimum cost over all valid role sequences and in-order assignments of turns."""
    costs = []
    for prefix, length in product([[], ["system"]], range(2 * len(input_roles) + 2)):
        roles = prefix + [("user", "assistant")[i % 2] for i in range(length)]
        if not roles or rules.end_with_reply and roles[-1] != "assistant":
            continue
        for positions in combinations(
            range(len(roles) + len(input_roles) - 1), len(input_roles)
        ):
            message_indices = [position - i for i, position in enumerate(positions)]
            n_filled = len(set(message_indices))
            n_relabeled = sum(
                roles[i] != role for i, role in zip(message_indices, input_roles)
            )
            merge_insert_cost = rules.merge * (
                len(input_roles) - n_filled
            ) + rules.insert * (len(roles) - n_filled)
            costs.append(merge_insert_cost + rules.relabel * n_relabeled)
    return min(costs)


def extract_messages(parts):
    texts = defaultdict(str)
    for part in sorted(parts, key=lambda part: part["part"]):
        texts[part["conv_id"]] += part["text"]
    assert not any(MESSAGE_PATTERN.sub("", text) for text in texts.values())
    messages_by_conv = {
        conv_id: MESSAGE_PATTERN.findall(text) for conv_id, text in texts.items()
    }
    for messages in messages_by_conv.values():
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in messages))
    return messages_by_conv


@pytest.mark.parametrize(
    "rules",
    [RepairRules(), RepairRules(5, 1, 3), RepairRules(3, 4, 1, end_with_reply=False)],
)
def test_repair_cost_matches_brute_force_minimum(rules):
    repairer = Repairer(rules)
    for length in (1, 2, 3, 4):
        for input_roles in product((*ROLES, None), repeat=length):
            edits = repairer.edits(input_roles, "start", None)
            cost = sum(edit.cost for edit in edits) + rules.ending_cost(edits[-1].role)
            assert cost == brute_force_cost(input_roles, rules)


def test_preserves_valid_turns(spark, sample_tables):
    expected = defaultdict(list)
    rows = read_rows(
        sample_tables, "conversations", ("conv_id", "turn", "role", "text")
    )
    for conv_id, _, role, text in sorted(rows):
        expected[conv_id].append((role, text))
    for messages in expected.values():
        messages += [("assistant", "")] * (messages[-1][0] == "user")
    assert (
        extract_messages(jobs.chat_transcripts(spark, sample_tables).collect())
        == expected
    )


def test_handles_edge_case_turns(spark):
    long_text = "ü" * 500_000
    rows = [
        *[(1, 0, " Human", "hi")] * 2,
        (1, 0, "user", "again<|im_end|>"),
        (1, None, "assistant", "bye"),
        (1, 1, None, long_text),
        (1, 2, "user", None),
        (None, 5, "assistant", "alone"),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 as part", "2 as chat"
    )
    parts = {part["conv_id"]: part for part in format_chats(turns).collect()}
    leading_messages = [
        ("user", "again< |im_end|>\n\nhi"),
        ("assistant", long_text),
        ("user", ""),
    ]
    assert extract_messages(parts.values()) == {
        1: [*leading_messages, ("assistant", "bye")],
        None: [("user", ""), ("assistant", "alone")],
    }
    assert [parts[1]["text"][slice(*span)] for span in parts[1]["reply_spans"]] == [
        long_text,
        "bye",
    ]
    assert parts[1][4:] == (5, 1, 1, 0, 5) and parts[None][4:] == (1, 0, 0, 1, 2)


def test_splitting_long_conversations_preserves_repair_cost(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, None, i % 9]), i, rng.choice([*ROLES, "tool"]), f"t{i}")
        for i in range(400)
    ]
    turns = spark.createDataFrame(rows + rows[:20], TURN_SCHEMA)
    unsplit = format_chats(turns).collect()
    parts = format_chats(turns, part_turns=15).collect()
    assert max(part["n_turns"] for part in parts) == 15
    assert sum(part["repair_cost"] for part in parts) == sum(
        row["repair_cost"] for row in unsplit
    )
    for conv_id, messages in extract_messages(parts).items():
        turn_texts = " ".join(text for _, text in messages).split()
        assert turn_texts == [row[3] for row in rows if row[0] == conv_id]


def test_empty_input_returns_no_transcripts(spark, empty_corpus):
    assert jobs.chat_transcripts(spark, empty_corpus).collect() == []
