"""Chat formatting: repair the role sequence at minimum cost, then render the transcript."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfold.functions.columns import typed_literal
from starfold.llm.corpus import sanitize_text
from starfold.llm.role_repair import (
    ASSISTANT,
    START,
    STATES,
    SYSTEM,
    USER,
    Repairer,
    RepairRules,
)
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import running_sum
from starfold.sources.checkpoints import materialize, measure

# Maps the role names used in common chat datasets to canonical roles.
ROLE_NAMES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_PARTS_PER_BATCH = 64
_TRANSCRIPT_SCHEMA = """
    text string, reply_spans array<struct<start: bigint, stop: bigint>>, n_turns bigint,
    n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost bigint
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape template markers by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    rules: RepairRules = RepairRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid transcripts.

    No turn is dropped. Turns are kept, merged into the previous message or relabelled, and empty
    messages are inserted, to minimize the repair cost over the whole conversation.

    The result has one row per ``part_turns`` turns of a conversation: ``conv_id``, a zero-based
    ``part``, ``text``, the ``reply_spans`` of actual assistant text in code points, and turn and
    edit counts. Concatenating the parts' texts gives the full transcript. Parts are repaired
    in separate tasks; only a small cost matrix per part is shuffled to a single task.

    Turns are ordered by ``turn``, nulls last, and then by role and text. A null or unknown role
    is always relabelled, and null text is treated as empty. Rows are deduplicated on all four
    columns. Null ids form one conversation. Other columns are ignored.
    """
    role = typed_literal(ROLE_NAMES, "map<string, string>")[lower(trim("role"))]
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        array_position(lit(list(STATES)), role).alias("role_order"),
        role.alias("role"),
        sanitize_text(),
    )
    # Wrap the id in a struct to get a null-safe join key.
    turns = turns.select(struct("conv_id").alias("chat"), turn.alias("turn"))
    long_chats = measure(
        turns.groupBy("chat").count().where(col("count") > part_turns).select("chat")
    )
    short_chat_turns = (
        lookup_join(turns, long_chats, ["chat"], "left_anti")
        if long_chats.count
        else turns
    )
    parts = _group_turns(short_chat_turns.withColumn("part", lit(0).cast("bigint")))
    parts = parts.withColumns({"entry": lit(START), "exit": lit(None).cast("string")})
    if long_chats.count:
        long_chat_turns = materialize(
            lookup_join(turns, long_chats, ["chat"], "left_semi").distinct()
        )
        parts = parts.unionByName(
            _split_conversations(long_chat_turns, rules, part_turns)
        )

    transcript_schema = StructType.fromDDL(_TRANSCRIPT_SCHEMA)
    arrow_schema = to_arrow_schema(transcript_schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = Repairer(rules)
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH)
                rows = [
                    _render_transcript(part, repairer, template)
                    for part in chunk.to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(rows, arrow_schema).columns
                names = ["conv_id", "part", *arrow_schema.names]
                yield pa.record_batch(
                    [chunk["conv_id"], chunk["part"], *columns], names
                )

    parts = parts.select("chat.conv_id", "part", "roles", "texts", "entry", "exit")
    return parts.mapInArrow(
        render_batches, StructType([*parts.schema[:2], *transcript_schema])
    )


def _group_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = array_distinct(sort_array(collect_list("turn")))
    grouped = turns.groupBy("chat", "part").agg(sorted_turns.alias("turns"))
    return grouped.select(
        "chat",
        "part",
        col("turns.role").alias("roles"),
        col("turns.text").alias("texts"),
    )


def _split_conversations(
    turns: DataFrame, rules: RepairRules, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, with the boundary states of a minimum-cost repair."""
    numbered = running_sum(turns, ["chat"], ["turn"], lit(1), "number")
    part_index = expr(f"(number - 1) div {part_turns}")
    parts = materialize(_group_turns(numbered.withColumn("part", part_index)))
    repairer = Repairer(rules)

    @arrow_udf("array<array<bigint>>")
    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        matrices = [
            [
                list(map(repairer.costs(input_roles, entry).get, STATES))
                for entry in STATES
            ]
            for input_roles in (part.as_py() for part in roles)
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.int64())))

    def assign_states(chat: pa.Table) -> pa.Table:
        chat = chat.sort_by("part")
        states = repairer.waypoints(
            {
                entry: {
                    exit_: cost
                    for exit_, cost in zip(STATES, costs)
                    if cost is not None
                }
                for entry, costs in zip(STATES, matrix.as_py())
            }
            for matrix in chat["costs"]
        )
        entries, exits = zip(*pairwise([*states[:-1], None]))
        columns = {"entry": pa.array(entries), "exit": pa.array(exits, pa.string())}
        return pa.table({"chat": chat["chat"], "part": chat["part"]} | columns)

    keys = parts.select("chat", "part")
    schema = StructType(
        [*keys.schema, *StructType.fromDDL("entry string, exit string")]
    )
    costs = parts.select("chat", "part", compute_cost_matrices("roles").alias("costs"))
    return parts.join(
        costs.groupBy("chat").applyInArrow(assign_states, schema), ["chat", "part"]
    )


def _render_transcript(part: dict, repairer: Repairer, template: ChatTemplate) -> dict:
    """Render one part, closing its last message only if it ends the conversation."""
    edits = repairer.edits(part["roles"], part["entry"], part["exit"])
    is_last = part["exit"] is None
    trailing_roles = repairer.rules.ending(edits[-1].role) if is_last else ()
    terminator = f"{template.closing}\n"

    def render_headers(*roles: str) -> str:
        return "".join(f"{terminator}{template.opening}{role}\n" for role in roles)

    fragments, spans, length = [], [], 0
    for edit, text in zip(edits, map(template.defused, part["texts"])):
        headers = render_headers(*edit.inserted, edit.role)
        prefix = template.between_merged if edit.is_merged else headers
        if not fragments and part["entry"] == START:
            prefix = prefix.removeprefix(terminator)
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if edit.role == ASSISTANT and text:
            spans.append((length - len(text), length))
    fragments.append(render_headers(*trailing_roles) + terminator * is_last)
    return {
        "text": "".join(fragments),
        "reply_spans": spans,
        "n_turns": len(edits),
        "n_merged": sum(edit.is_merged for edit in edits),
        "n_relabelled": sum(edit.is_relabelled for edit in edits),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(trailing_roles),
        "repair_cost": sum(edit.cost for edit in edits)
        + repairer.rules.insert * len(trailing_roles),
    }
