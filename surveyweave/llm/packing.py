"""Best-fit packing of documents into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into pieces. Pieces are dealt evenly to tasks, each of
which packs its own: longest piece first, into the open sequence that it fills best. Where none has
room, the sequence length that costs least per expected token is opened, and once everything is
placed each sequence shrinks to the shortest length that holds its contents. Only ids and lengths
move between machines.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.bpe import encode_documents, token_lengths
from surveyweave.llm.storage import stored

LENGTHS = (2048, 4096, 8192, 16384)
SEQUENCE_COST = 64  # fixed cost of any sequence, in tokens
ATTENTION = 24_576  # sequence length at which attention costs as much as all the rest
PIECES_PER_TASK = 50_000


def cost(length: int) -> float:
    """Cost of training on one sequence, in tokens of a very short one."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (length, positions in ``sizes``); every size is at most the longest length."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest = sum(sizes)
    members: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)  # open sequences by free tokens
    rooms: list[int] = []  # the distinct free sizes, ascending
    for i in order:
        size = sizes[i]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
            members[sequence].append(i)
        else:  # what is still to be placed may fill a longer sequence
            room = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / min(n, rest), n))
            sequence = len(members)
            members.append([i])
        rest -= size
        left = room - size
        if left:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(sequence)
    used = (sum(sizes[i] for i in own) for own in members)
    return [(lengths[bisect_left(lengths, n)], own) for n, own in zip(used, members)]


def pack_texts(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``pack_documents`` by the encoded length of each text, and one end mark after it.

    ``tokenizer`` is the path of a tokenizer file that every machine can read.
    """
    lengths = stored(token_lengths(docs, tokenizer, keys), "token-lengths")  # read several times, encoded once
    return pack_documents(lengths, F.col("n_tokens") + 1, keys=keys)


def pack_documents(docs: DataFrame, n_tokens: Column, lengths: tuple[int, ...] = LENGTHS,
                   keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per sequence: its ``length``, the tokens ``used`` and its ``pieces`` in order.

    ``n_tokens`` is a document's encoded length. A piece names its document by the columns ``keys`` and the
    range of tokens ``start`` to ``stop`` (exclusive). Documents without tokens, or of unknown length, have
    no piece. Each row of ``docs`` is packed, repeated ones too. Every token of every row lands in one sequence.
    """
    longest = max(lengths)
    fields = [*keys, "start", "stop"]
    rows = docs.select(*keys, F.coalesce(n_tokens.cast("long"), F.lit(0)).alias("_n")).where("_n > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(longest).cast("long"))
    pieces = rows.select(*keys, "_n", F.explode(starts).alias("start")).select(
        *keys, "start", F.least(F.col("start") + longest, "_n").alias("stop")
    )
    full = pieces.where(F.col("stop") - F.col("start") == longest).select(
        F.lit(longest).cast("long").alias("length"),
        F.lit(longest).cast("long").alias("used"),
        F.array(F.struct(*fields)).alias("pieces"),
    )
    open_pieces = pieces.where(F.col("stop") - F.col("start") < longest)
    # Dealing row by row keeps tasks even however often an id occurs; Spark sorts first, so a
    # task that runs again gets the same rows.
    tasks = 1 + docs.count() // PIECES_PER_TASK

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        own = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in fields]).combine_chunks()
        sizes = pc.subtract(own["stop"], own["start"]).to_pylist()
        packed = pack(sizes, lengths)
        for at in range(0, len(packed), 1000):
            some = packed[at : at + 1000]
            held = own.take([i for _, members in some for i in members]).combine_chunks()
            held = pa.StructArray.from_arrays([held[c].chunk(0) for c in fields], fields)
            ends = [0, *accumulate(len(members) for _, members in some)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([n for n, _ in some], pa.int64()),
                    pa.array([sum(sizes[i] for i in members) for _, members in some], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held),
                ],
                names=["length", "used", "pieces"],
            )

    return full.unionByName(open_pieces.repartition(tasks).mapInArrow(pack_task, full.schema))


def sequence_tokens(sequences: DataFrame, docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Token ids of packed ``sequences``, as little-endian 32-bit integers, in ``token_ids``.

    Pieces must name documents by ``doc_id`` and ``text_hash``, so that documents without an id of their own
    are told apart. ``docs`` are those that were packed; ``end`` is the id of the end mark behind each text.
    """
    texts = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).dropDuplicates(["_key"])
    encoded = encode_documents(texts.select(F.col("_key").alias("doc_id"), "text"), tokenizer).select(
        F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_hash").alias("_hash"),
        F.concat("token_ids", F.lit(end.to_bytes(4, "little"))).alias("_ids"),
    )
    rows = sequences.withColumn("_sequence", F.xxhash64("pieces"))
    pieces = rows.select("_sequence", "pieces", F.posexplode("pieces").alias("_at", "_piece")).drop("pieces").distinct()
    same = F.col("_piece.doc_id").eqNullSafe(F.col("_id")) & (F.col("_piece.text_hash") == F.col("_hash"))
    first, size = F.col("_piece.start") * 4 + 1, (F.col("_piece.stop") - F.col("_piece.start")) * 4
    own = F.substring("_ids", first.cast("int"), size.cast("int"))
    joined = pieces.join(encoded, same).groupBy("_sequence").agg(F.sort_array(F.collect_list(F.struct("_at", own.alias("ids")))).alias("_own"))
    whole = F.aggregate("_own.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids))
    return rows.join(joined, "_sequence").select(*sequences.columns, whole.alias("token_ids"))
