"""Repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn and then user and assistant in turn, at least
one pair of them, or no turns at all. For each broken one the cheapest edits are found: keep a
turn, give it the other role, delete it or insert an empty one. This is a shortest path, where each node is
a turn and the last role so far. An edge's weight is one integer: its high digits are the
cost, and below them each edit has a digit of fixed width at its place in the audit, with zeros after
the last one. So the least integer is the cheapest way, and of equally cheap ones that whose
audit comes first by letter: D, I, K, R. (Of two equally cheap ways to a node none can be the start of the
other, as only insertions could follow, and they cost something.)

Turns are ordered and compared over many tasks. Only two letters a turn are gathered for a
conversation, as its audit is one value anyway; texts never are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.store import SPACE, WORD, joined, stored

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
LETTERS = " DIKR"
#: The role that comes after a turn with this initial; none comes before the first turn.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns after which letters that all ways share leave the integers.
SETTLED = 64


def _weight(cost: int, letters: str, width: int) -> int:
    for letter in letters:
        cost = cost << 3 | LETTERS.index(letter)
    return cost << 3 * (width - len(letters))


def _letters(weight: int, used: int, width: int) -> str:
    return "".join(LETTERS[weight >> 3 * (width - 1 - k) & 7] for k in range(used))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair. A turn is two letters: the initial of its role, and its
    fault: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none."""
    done, best = "", {"": (0, "")}
    for begin in range(0, max(len(turns), 1), 2 * SETTLED):
        block = turns[begin : begin + 2 * SETTLED]
        width = max(len(letters) for _, letters in best.values()) + 3 * len(block) // 2 + 2
        ways = {last: (_weight(cost, letters, width), len(letters)) for last, (cost, letters) in best.items()}

        def offer(to: dict[str, tuple[int, int]], way: tuple[int, int], letter: str, cost: int, last: str, width: int = width) -> None:
            weight = way[0] + (cost << 3 * width) + (LETTERS.index(letter) << 3 * (width - 1 - way[1]))
            if last not in to or weight < to[last][0]:
                to[last] = weight, way[1] + 1

        def insert(ways: dict[str, tuple[int, int]], offer=offer) -> None:
            for _ in range(2):  # a third one would lead back to the first
                for last, way in list(ways.items()):
                    offer(ways, way, "I", INSERT, FOLLOWS[last])

        for k in range(0, len(block), 2):
            insert(ways)
            after: dict[str, tuple[int, int]] = {}
            for last, way in ways.items():
                offer(after, way, "D", DELETE, last)
                if block[k + 1] not in "bd":
                    more = UNFINISHED if block[k + 1] == "t" else 0
                    offer(after, way, "R", REROLE + more, FOLLOWS[last])
                    if block[k] == FOLLOWS[last] or block[k] == "s" and not last:
                        offer(after, way, "K", more, block[k])
            ways = after
        if begin + len(block) >= len(turns):
            insert(ways)
            weight, used = min(ways[last] for last in ("", "a") if last in ways)
            return weight >> 3 * width, done + _letters(weight, used, width)
        # Two insertions lead from any last role to "u" or "a", and a system turn can be deleted: dearer ways can't win.
        limit = (min(weight for weight, _ in ways.values()) >> 3 * width) + 2 * INSERT + DELETE
        best = {last: (weight >> 3 * width, _letters(weight, used, width)) for last, (weight, used) in ways.items() if weight >> 3 * width <= limit}
        shared = commonprefix([letters for _, letters in best.values()])
        done, best = done + shared, {last: (cost, letters[len(shared) :]) for last, (cost, letters) in best.items()}
    raise AssertionError("the last block returns")


@lru_cache(maxsize=100_000)
def remembered_edits(turns: str) -> tuple[int, str]:
    """The same for short conversations, many of which have the same faults."""
    return cheapest_edits(turns)


def _edits(rows: list[int], turns: str, audit: str) -> list[dict]:
    """The turns of the repaired conversation: the row each comes from, if any, and its role if that is new."""
    out, last, at = [], "", 0
    for letter in audit:
        if letter != "D":
            last = turns[2 * at] if letter == "K" else FOLLOWS[last]
            out.append({"place": len(out), "edit": letter, "row": None if letter == "I" else rows[at], "new_role": None if letter == "K" else ROLES[last]})
        at += letter != "I"
    return out


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations (conv_id, turn, role, text; other columns are left out).

    Returns a report and the repaired turns. The report has one row per conversation: ``gaps``
    (numbers missing between its first and last turn), ``blank``, ``duplicate`` and ``truncated`` turns (the
    first fault of each counts), ``illegal`` neighbours, and ``cost`` and ``audit`` of the edits. The turns are conv_id,
    place (from 0), edit, role and text.

    Turns are in the order of their number, null first, then role and text. A null text is empty, and a null
    or unknown role can't be kept. Rows without a conv_id are one conversation. Turns that repeat are duplicates from the second on. An
    empty table gives two empty ones.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges end within turns that begin alike, but not where equal ones lie: texts needn't be sampled whole.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    rows = stored(rows.sortWithinPartitions("conv_id", "turn", "role", "text").withColumns({"row": F.monotonically_increasing_id(), "digest": F.sha2("text", 256)}), "ordered-turns")

    same = ["conv_id", "role", "digest"]
    again = rows.groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    fault = (F.when(~F.col("text").rlike(WORD), "b").when(F.col("row") > F.col("first"), "d")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    codes = joined(rows, again, same, "left").select("conv_id", "row", "turn", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("code"))
    gathered = codes.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("row", "turn", "code"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column(1).to_pylist():
                numbers, codes = {t["turn"] for t in turns} - {None}, "".join(t["code"] for t in turns)
                initials, faults = codes[::2], codes[1::2]
                cost, audit = (remembered_edits if len(codes) < 200 else cheapest_edits)(codes)
                out.append({"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), "cost": cost, "audit": audit, "edits": _edits([t["row"] for t in turns], codes, audit)})
            found = pa.RecordBatch.from_pylist(out, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=["conv_id", *schema.names])

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    edit = pa.struct({"place": pa.int64(), "edit": pa.string(), "row": pa.int64(), "new_role": pa.string()})
    schema = pa.schema({**{c: pa.int64() for c in counts}, "audit": pa.string(), "edits": pa.list_(edit)})
    plans = stored(gathered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, edits array<struct<place: long, edit: string, row: long, new_role: string>>"), "repairs")
    turns = plans.select("conv_id", F.explode("edits").alias("to")).select("conv_id", "to.*").join(rows.select("row", "role", "text"), "row", "left")
    return plans.drop("edits"), turns.select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
