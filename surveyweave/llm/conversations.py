"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant
turn. Turns can be kept, given another role, deleted, or inserted empty. The cheapest edits are found by
iterative-deepening A*: a depth-first search in the alphabetical order of the edits' initials, under a
bound on the cost that rises until a way is found. States that failed are remembered with the budget that
they had. The first way found is thus the cheapest, and the first by name of equally cheap ones.

Turns are put in order by a distributed sort, so a conversation may span many tasks. A conversation comes
together only as two letters a turn, no more than the list of edits that it gets. It is searched in blocks
of turns: for each state in which a block can end, the cheapest way there is carried on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
BLOCK = 32  # turns searched at once
_SPACES = " \t\n\x0b\f\r"

# What the next turn may be after each state, and the state that it leads to: start, after the system
# turn, after a user turn, after an assistant turn.
_NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
_REACHES = {
    "start": {"start", "system", "user", "assistant"}, "system": {"system", "user", "assistant"},
    "user": {"user", "assistant"}, "assistant": {"user", "assistant"},
}


def cheapest_edits(roles: str, faults: str, start: str, goal: str) -> tuple[int, str, str] | None:
    """Cost, edits and new roles of the cheapest way from state ``start`` to ``goal`` over all turns.

    ``roles`` has each turn's initial; ``faults`` is ``b`` or ``d`` for a turn that must go, ``t`` for a
    truncated one, else ``-``. Edits are D, I, K and R; a new role is ``u`` or ``a``, else ``-``. None
    where no edits lead to the goal.
    """
    if goal not in _REACHES[start]:
        return None
    size = len(roles)
    least = [0] * (size + 1)  # no turn costs less than its own cheapest edit
    for i in range(size - 1, -1, -1):
        least[i] = least[i + 1] + (0 if faults[i] == "-" else DELETE)

    def remaining(i: int, state: str) -> int:
        if goal == "start" or state == goal == "system":
            return DELETE * (size - i)
        if goal == "system":  # one system turn stays, the others go
            return DELETE * (size - i - 1) if "s" in roles[i:] else math.inf
        return least[i] + (INSERT if i == size and state != goal else 0)

    bound = remaining(0, start)
    while bound < math.inf:
        failed: dict[tuple[int, str], int] = {}
        beyond = math.inf

        def search(i: int, state: str, budget: int) -> tuple[int, str, str] | None:
            nonlocal beyond
            if i == size and state == goal:
                return 0, "", ""
            needed = remaining(i, state)
            if needed > budget:
                beyond = min(beyond, bound + needed - budget)
                return None
            if failed.get((i, state), -1) >= budget:
                return None
            role = "a" if state == "user" else "u"
            moves = [("I", "-", INSERT, i, _NEXT[state][role])]
            if i < size:
                moves.insert(0, ("D", "-", DELETE, i + 1, state))
                if faults[i] in "-t":
                    extra = TRUNCATED if faults[i] == "t" else 0
                    if roles[i] in _NEXT[state]:
                        moves.append(("K", "-", extra, i + 1, _NEXT[state][roles[i]]))
                    moves.append(("R", role, extra + REROLE, i + 1, _NEXT[state][role]))
            for edit, given, price, to, then in moves:
                if goal not in _REACHES[then]:
                    continue
                if price > budget:
                    beyond = min(beyond, bound + price + remaining(to, then) - budget)
                    continue
                found = search(to, then, budget - price)
                if found:
                    return found[0] + price, edit + found[1], (role if edit == "I" else given) + found[2]
            failed[i, state] = budget
            return None

        found = search(0, start, bound)
        if found:
            return found
        bound = beyond
    return None


def repair(roles: str, faults: str) -> tuple[int, str, str]:
    """Cost, edits and new roles of the cheapest repair of a whole conversation.

    Ways that end a block in the same state at the same cost have used the same turns, so none of their
    edit lists begins with another, and the first by name stays the first whatever follows.
    """
    ways = {"start": (0, "", "")}
    for at in range(0, max(len(roles), 1), BLOCK):
        reached: dict[str, tuple[int, str, str]] = {}
        for state, (cost, edits, given) in ways.items():
            for goal in _REACHES[state]:
                found = cheapest_edits(roles[at : at + BLOCK], faults[at : at + BLOCK], state, goal)
                if found:
                    way = (cost + found[0], edits + found[1], given + found[2])
                    reached[goal] = min(reached.get(goal, way), way)
        ways = reached
    return min(ways[state] for state in ("start", "assistant"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations given as parts of (first position, roles, faults)."""
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        out = {"illegal": [], "cost": [], "audit": [], "turns": []}
        for parts in batch.column("parts").to_pylist():
            roles, faults = ("".join(part[k] for part in parts) for k in ("roles", "faults"))
            places = (part["first"] + k for part in parts for k in range(len(part["roles"])))
            cost, edits, given = repair(roles, faults)
            turns = []
            for edit, role in zip(edits, given):
                place = None if edit == "I" else next(places)
                if edit != "D":
                    turns.append({"place": place, "role": names.get(role)})
            out["illegal"].append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
            out["cost"].append(cost)
            out["audit"].append(edits)
            out["turns"].append(turns)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))]
        rest = [c for c in batch.schema.names if c != "parts"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), *(pa.array(v, kind) for v, kind in zip(out.values(), kinds))],
            names=[*rest, *out],
        )


class Repairs:
    """Repairs of ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text`` of each turn.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text counts as
    blank. A turn's first fault counts: ``blank``, ``duplicate`` (its role and text came earlier in the
    conversation) or ``truncated`` (it doesn't end with . ! or ?).
    """

    def __init__(self, conversations: DataFrame):
        order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
        rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        self.turns = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    def plans(self) -> DataFrame:
        """One row per conversation: ``gaps`` in its turn numbers, turns by fault, ``illegal`` neighbours, the
        least ``cost``, the edits as ``audit``, and the repaired ``turns`` (``place`` of the turn kept, null
        for an inserted one, and its new ``role``, null for an unchanged one)."""
        bare = F.rtrim("text", F.lit(_SPACES))
        rows = self.turns.select(
            "conv_id", "turn", "place", "role", (bare == "").alias("blank"), F.substring(bare, -1, 1).alias("last"),
            F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("check"),
        )
        firsts = rows.groupBy("conv_id", "role", "hash", "check").agg(F.min("place").alias("place"))
        marked = rows.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
        fault = (
            F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d")
            .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
        )
        initial = F.substring("role", 1, 1)
        marked = marked.select(
            "conv_id", "turn", "place", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial")
        )
        # First in parts of bounded size, so that a conversation comes together as short texts.
        parts = marked.groupBy("conv_id", F.shiftright("place", 10).alias("_part")).agg(
            F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("own")
        ).select("conv_id", F.struct(
            "first", F.array_join("own.initial", "").alias("roles"), F.array_join("own.fault", "").alias("faults")
        ).alias("part"))
        whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
        kind = whole.schema["conv_id"].dataType.simpleString()
        # Dealt anew, as Spark would put these short rows into one task, and the search takes time.
        whole = whole.repartition(int(whole.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        plans = whole.mapInArrow(_plans, f"conv_id {kind}, illegal long, cost long, audit string, "
                                         "turns array<struct<place: bigint, role: string>>")
        numbers = marked.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")),
        ).withColumnRenamed("conv_id", "_id")
        return plans.join(numbers, plans["conv_id"].eqNullSafe(numbers["_id"])).select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"
        )

    def repaired(self, plans: DataFrame) -> DataFrame:
        """Turns of the repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
        wanted = plans.select("conv_id", F.posexplode("turns").alias("turn", "own"))
        wanted = wanted.select("conv_id", "turn", F.col("own.place").alias("place"), F.col("own.role").alias("new"))
        old = self.turns.select("place", "role", "text")
        kept = wanted.where(F.col("place").isNotNull()).join(old, "place").select(
            "conv_id", "turn", F.coalesce("new", "role").alias("role"), "text"
        )
        added = wanted.where(F.col("place").isNull()).select(
            "conv_id", "turn", F.col("new").alias("role"), F.lit("").alias("text")
        )
        return kept.unionByName(added)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, edits and cost of each conversation, with a digest of its repaired turns as ``role:text`` lines."""
    repairs = Repairs(conversations)
    plans = stored(repairs.plans(), "repairs")
    line = F.concat_ws(":", "role", "text")
    digests = repairs.repaired(plans).groupBy(F.col("conv_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", line.alias("line")))).alias("own")
    ).select("_id", F.sha2(F.array_join("own.line", "\n"), 256).alias("digest"))
    return plans.join(digests, plans["conv_id"].eqNullSafe(digests["_id"]), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
