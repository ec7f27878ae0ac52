"""Repair the roles of conversations at least cost and render them for chat training.

A legal conversation may open with one system turn and then alternates between
user and assistant, user first. A turn can be kept, given another role, or merged
into the turn before it, and an empty turn can be inserted; dynamic programming over the
automaton of legal turns finds the cheapest combination. A step of this program is
a small matrix of costs between the roles before and after it, and such matrices
can be combined in any grouping. So turns are spread by range over all tasks, each
task sums up the conversations that reach beyond it, and even one conversation
with a third of all turns is repaired in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.llm.common import checkpointed

ROLES = ["system", "user", "assistant"]
START = 3
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 3.0
NEVER = np.inf
#: Turns to insert between the last role (rows, the start last) and the next one; -1 merges, None is not legal.
BETWEEN = [
    [-1, [], ["user"]],
    [None, -1, []],
    [None, [], -1],
    [[], [], ["user"]],
]


def _step(role: str | None) -> np.ndarray:
    """Costs from each last role to each role this turn may get; a missing or unknown role is free to be named."""
    out = np.full((4, 4), NEVER)
    for last, row in enumerate(BETWEEN):
        for new, way in enumerate(row):
            if way is not None:
                relabel = 0 if role == ROLES[new] else RELABEL if role in ROLES else NAME
                out[last, new] = relabel + (MERGE if way == -1 else INSERT * len(way))
    return out


STEPS = {role: _step(role) for role in [*ROLES, None]}


def cheapest_roles(roles: list[str | None], first: int = START, last: int | None = None) -> list[int]:
    """The roles of the cheapest repair, from last role ``first`` on, ending in ``last`` if given; ties keep role order."""
    cost, back = np.full(4, NEVER), []
    cost[first] = 0
    for role in roles:
        ways = cost[:, None] + STEPS.get(role, STEPS[None])
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    at, out = int(cost.argmin()) if last is None else last, []
    for choice in reversed(back):
        out.append(at)
        at = int(choice[at])
    return out[::-1]


def rendered(roles: list[int], texts: list[str], first: int, closes: bool) -> list[str]:
    """One piece for each turn; the pieces of a conversation join to its whole text.

    Markers inside a text are broken up, so that no turn can end itself.
    """
    out, last = [], first
    for role, text in zip(roles, texts):
        way, text = BETWEEN[last][role], text.replace("<|im_", "<| im_")
        close = "" if last == START else "<|im_end|>\n"
        opened = "".join(f"<|im_start|>{r}\n<|im_end|>\n" for r in way) if way != -1 else ""
        out.append(f"\n\n{text}" if way == -1 else f"{close}{opened}<|im_start|>{ROLES[role]}\n{text}")
        last = role
    if closes and out:
        out[-1] += "<|im_end|>\n"
    return out


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Runs of rows of one conversation."""
    run: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if run and run[0]["conv"] != row["conv"]:
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The combined costs of a task's first and last conversation, which may reach into other tasks."""
    ends: list[tuple] = []
    for run in _conversations(batches):
        costs = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
        for row in run:
            costs = (costs[:, :, None] + STEPS.get(row["role"], STEPS[None])[None]).min(axis=1)
        ends = [*ends[:1], (run[0]["part"], run[0]["conv"], costs.ravel().tolist())]
    if ends:
        part, conv, costs = zip(*ends)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(conv, pa.int64()), pa.array(costs, pa.list_(pa.float64()))],
                                         ["part", "conv", "costs"])


def _plan(ends: list) -> dict[tuple[int, int | None], tuple[int, int, bool]]:
    """For each (task, conversation) of several tasks: the role before, the role at its end, and whether it is the last."""
    chains: dict = {}
    for row in sorted(ends, key=lambda r: r["part"]):
        chains.setdefault(row["conv"], []).append((row["part"], np.array(row["costs"]).reshape(4, 4)))
    plan = {}
    for conv, chain in chains.items():
        cost, back = np.where(np.arange(4) == START, 0.0, NEVER), []
        for _, costs in chain:
            back.append((cost[:, None] + costs).argmin(axis=0))
            cost = (cost[:, None] + costs).min(axis=0)
        at = int(cost.argmin())
        for i in range(len(chain) - 1, -1, -1):
            before = int(back[i][at])
            plan[chain[i][0], conv] = (before, at, i == len(chain) - 1)
            at = before
    return plan


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, new_role, rendered) for every turn, in conversation order within each file.

    ``turns`` has conv_id, turn, role and text. Repeated deliveries of the same turn count once.
    Turns of equal number follow role and text; null turns come first, null texts are empty, and
    rows without a conversation id form one conversation. Joined in order, the ``rendered`` pieces
    are the conversation's whole text.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", "role", "text").distinct()
    spread = rows.withColumn("tie", F.xxhash64("role", "text"))
    order = ["conv", "turn", "tie", "role", "text"]
    parts = spread.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = spread.repartitionByRange(int(parts), "conv", "turn", "tie").sortWithinPartitions(*order).drop("tie")
    ordered = checkpointed(ordered.withColumn("part", F.spark_partition_id()))
    # Two rows for each partition, whatever the number of turns.
    plan = _plan(ordered.select("part", "conv", "role").mapInArrow(_sum_up, "part int, conv long, costs array<double>").collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _conversations(batches):
            first, last, closes = plan.get((run[0]["part"], run[0]["conv"]), (START, None, True))
            roles = cheapest_roles([r["role"] for r in run], first, last)
            pieces = rendered(roles, [r["text"] or "" for r in run], first, closes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["conv"] for r in run], pa.int64()), pa.array([r["turn"] for r in run], pa.int64()),
                 pa.array([r["role"] for r in run], pa.string()), pa.array([ROLES[r] for r in roles], pa.string()), pa.array(pieces, pa.string())],
                ["conv_id", "turn", "role", "new_role", "rendered"])

    return ordered.mapInArrow(repair, "conv_id long, turn long, role string, new_role string, rendered string")
