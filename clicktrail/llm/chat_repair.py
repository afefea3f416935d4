"""Chat formatting: the cheapest repair of each conversation's roles, then its rendering.

A conversation may open with a system turn; after that user and assistant take turns,
starting with the user.  Where the logged roles break this order, a turn may be merged into
the one before it, relabelled, or preceded by an empty turn.  Dynamic programming over the
automaton's states finds the cheapest repair.

A stretch of turns acts on the states like a matrix whose entries are costs, and such
matrices can be multiplied in any grouping.  So a conversation may span many partitions: each
partition first sums up its stretch, the few sums at partition borders fix the states there,
and each partition then repairs its stretch by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clicktrail.llm.rows import whole_text, with_types_of
from clicktrail.session import checkpoint_root

#: States: nothing written yet, or the role of the message written last.
START, ROLES = "", ("system", "user", "assistant")
STATES = (START, *ROLES)
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
OTHER_NAMES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant",
               "model": "assistant", "ai": "assistant", "developer": "system"}
#: Costs of the repairs; a turn without a usable role is cheaper to label.
MERGE, INSERT, RELABEL, LABEL = 2, 3, 4, 1

OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
NEVER = float("inf")


def moves_of(role: str | None) -> list[list[tuple[float, str, str] | None]]:
    """For each state before and after a turn, the cheapest ``(cost, action, inserted role)``."""
    table: list[list[tuple[float, str, str] | None]] = [[None] * len(STATES) for _ in STATES]

    def offer(before: str, after: str, move: tuple[float, str, str]) -> None:
        row, column = STATES.index(before), STATES.index(after)
        if table[row][column] is None or move[0] < table[row][column][0]:
            table[row][column] = move

    for before in STATES:
        if before == role:
            offer(before, before, (MERGE, "merge", ""))
        for after in NEXT[before]:
            offer(before, after, (0, "keep", "") if after == role
                  else (RELABEL if role in ROLES else LABEL, "relabel", ""))
            if role in NEXT[after]:
                offer(before, role, (INSERT, "insert", after))
    return table


MOVES = {role: moves_of(role) for role in (*ROLES, None)}
Costs = list[list[float]]
NEUTRAL: Costs = [[0 if a == b else NEVER for b in STATES] for a in STATES]


def then(first: Costs, second: Costs) -> Costs:
    """Costs of one stretch of turns followed by another."""
    return [[min(a + second[k][j] for k, a in enumerate(row)) for j in range(len(STATES))] for row in first]


def costs_of(roles: Iterator[str | None]) -> Costs:
    """Cheapest repair of a stretch for each state before and after it."""
    costs = NEUTRAL
    steps = {role: [[move[0] if move else NEVER for move in row] for row in table]
             for role, table in MOVES.items()}
    for role in roles:
        costs = then(costs, steps[role])
    return costs


def repair(roles: list[str | None], before: int = 0, after: int | None = None) -> list[tuple[str, str, str]]:
    """``(action, role, inserted role)`` of each turn on the cheapest path between two states.

    Of equally cheap paths the one through the earlier state of ``STATES`` is taken.
    """
    reached = [0 if state == before else NEVER for state in range(len(STATES))]
    origins = []
    for role in roles:
        table = MOVES[role]
        best = [min((reached[a] + table[a][b][0], a) if table[a][b] else (NEVER, a)
                    for a in range(len(STATES))) for b in range(len(STATES))]
        reached = [cost for cost, _ in best]
        origins.append([a for _, a in best])
    state = min(range(len(STATES)), key=reached.__getitem__) if after is None else after
    path = []
    for role, origin in zip(reversed(roles), reversed(origins), strict=True):
        _, action, inserted = MOVES[role][origin[state]][state]
        path.append((action, STATES[state], inserted))
        state = origin[state]
    return path[::-1]


def render(turns: list[tuple[str, str, str]], texts: list[str], begins: bool, ends: bool) -> list[str]:
    """The part of the formatted conversation that each turn adds."""
    parts = []
    for (action, role, inserted), text in zip(turns, texts, strict=True):
        if action == "merge":
            parts.append("\n\n" + text)
            continue
        opening = "" if begins and not parts else CLOSE
        if inserted:
            opening += OPEN.format(inserted) + CLOSE
        parts.append(opening + OPEN.format(role) + text)
    if ends and parts:
        parts[-1] += CLOSE
    return parts


def border_states(stretches: list[tuple[int, object, Costs]]) -> dict[tuple[int, object], tuple]:
    """States before and after each stretch of the conversations that touch partition borders,
    and whether the conversation begins and ends with it: ``(before, after, begins, ends)``."""
    fixed = {}
    for conversation, group in groupby(sorted(stretches, key=itemgetter(0)), key=itemgetter(1)):
        parts = list(group)
        sums = [NEUTRAL]
        for _, _, costs in parts:
            sums.append(then(sums[-1], costs))
        after = min(range(len(STATES)), key=sums[-1][0].__getitem__)
        for i in range(len(parts) - 1, -1, -1):
            partition, _, costs = parts[i]
            before = min(range(len(STATES)), key=lambda s: sums[i][0][s] + costs[s][after])
            fixed[partition, conversation] = (before, after, i == 0, i == len(parts) - 1)
            after = before
    return fixed


def conversations_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conversation, turns in groupby(rows, key=itemgetter("conv_id")):
        yield conversation, turns


def format_chats(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Each logged turn with its repair and the text it adds to the formatted conversation.

    Columns: ``conv_id, turn, place, role, action, new_role, inserted_role, rendered``.
    ``place`` grows through the whole table; the ``rendered`` parts of a conversation joined
    in that order are the conversation, so even a huge one never needs to fit in one row.

    Turns are taken by number, those without a number last; ties are ordered by role and
    text, and repeated rows are turns of their own.  Missing texts are empty.  Missing and
    unknown roles are labelled.  Turns without a conversation id form one conversation.
    """
    checkpoint_root(conversations.sparkSession)
    named = F.lower(F.trim(F.col(role_column).cast("string")))
    for other, role in OTHER_NAMES.items():
        named = F.when(named == other, F.lit(role)).otherwise(named)
    turns = conversations.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.when(named.isin(*ROLES), named).alias("role"), whole_text(text_column).alias("text"),
        F.monotonically_increasing_id().alias("copy"),
    )
    order = [F.asc_nulls_last("conv_id"), F.asc_nulls_last("turn"), F.asc_nulls_last("role"),
             F.xxhash64("text"), F.col("copy")]
    # The stored partitions keep their borders, whatever is computed again later.
    ordered = (
        turns.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place"),
                F.spark_partition_id().alias("partition"))
        .checkpoint()
    )
    cells = len(STATES) ** 2
    ends_schema = with_types_of(ordered, ["partition", "conv_id"], "costs array<double>")
    ends_arrow = to_arrow_schema(ends_schema)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of the first and the last conversation of a partition."""
        first = last = None
        for conversation, turns in conversations_in(batches):
            start = next(turns)
            costs = then(costs_of([start["role"]]), costs_of(turn["role"] for turn in turns))
            last = {"partition": start["partition"], "conv_id": conversation, "costs": sum(costs, [])}
            first = first or last
        if first:
            yield pa.RecordBatch.from_pylist([first] + [last] * (last is not first), schema=ends_arrow)

    # At most two rows for each partition.
    stretches = ordered.select("partition", "conv_id", "role").mapInArrow(sum_up, ends_schema).collect()
    side = len(STATES)
    fixed = border_states([
        (row["partition"], row["conv_id"], [row["costs"][i:i + side] for i in range(0, cells, side)])
        for row in stretches
    ])
    schema = with_types_of(
        ordered, ["conv_id", "turn", "place", "role"],
        "action string, new_role string, inserted_role string, rendered string",
    )
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation, group in conversations_in(batches):
            turns = list(group)
            before, after, begins, ends = fixed.get(
                (turns[0]["partition"], conversation), (0, None, True, True))
            moves = repair([turn["role"] for turn in turns], before, after)
            parts = render(moves, [turn["text"] for turn in turns], begins, ends)
            for turn, (action, role, inserted), part in zip(turns, moves, parts, strict=True):
                out.append({**turn, "action": action, "new_role": role,
                            "inserted_role": inserted or None, "rendered": part})
                size += len(part)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return ordered.mapInArrow(write, schema)
