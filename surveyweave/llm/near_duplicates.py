"""Near-duplicate groups by MinHash, with sequential Bayesian verification and exact confirmation.

Texts are sets of word shingles. Texts with equal sets share one node. Signatures are cut into bands;
nodes that agree on a band share a bucket. In every bucket each node is compared with one hub, so the
number of comparisons follows the number of nodes. Signatures are compared batch by batch: a pair is
dropped once its similarity is too unlikely to reach the threshold, and survivors are confirmed on
their full sets. Buckets that still hold several groups are then searched for links between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.components import components
from surveyweave.llm.storage import stored, tasks_for
from surveyweave.llm.words import hash_words, mix, run_hashes, text_blocks

HASHES, ROWS = 125, 5  # a pair at the threshold shares no band with probability 0.00005
BATCH = 25  # hashes compared before a pair is judged again
MISS = 1e-4  # a pair is dropped when its chance of reaching the threshold is below this
PERCENT = 80
BLOCK = 128  # nodes of a bucket that are compared in one go
COMPARISONS = 500_000  # of signatures that are worth a task of their own
SHINGLE_BYTES = 6

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LAST = np.uint64(0xD6E8FEB86659FD93)


def _least_matches() -> dict[int, int]:
    """For each number of compared hashes, the fewest matches with which a pair goes on.

    With every similarity equally likely beforehand, the chance of reaching the threshold after ``m``
    matches of ``n`` is that of at most ``m`` successes in ``n + 1`` draws at the threshold.
    """
    out, p = {}, PERCENT / 100
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        out[n] = m
    return out


LEAST_MATCHES = _least_matches()


def signature(shingles: np.ndarray) -> bytes:
    """``HASHES`` MinHash values of 16 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * _FACTORS).min(axis=0), out=least)
    return ((least * _LAST) >> np.uint64(48)).astype("<u2").tobytes()


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of signature rows may reach the threshold, judged after each batch of hashes."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for n, least in LEAST_MATCHES.items():
        batch = slice(n - BATCH, n)
        matches = matches + (left[alive, batch] == right[alive, batch]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(column):
        found = hash_words(data, offsets, fold_case=True)
        for a, b in zip(found.bounds, found.bounds[1:]):
            yield np.unique(run_hashes(found.hashes[a:b], words))


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(len(column), HASHES)


def _prints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (null without words) and ``signature``."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for own in _sets(batch.column("text"), words):
                sizes.append(len(own))
                # Sums of well-mixed values tell sets apart and do not depend on order.
                total = int(np.sum(mix(own ^ _LAST), dtype=np.uint64)) if len(own) else None
                nodes.append(None if total is None else total - (1 << 63))
                signatures.append(signature(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "node", "signature"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(make, f"doc_id {kind}, text_hash long, n_shingles long, node long, signature binary")


def _shingle_sets(docs: DataFrame, nodes: DataFrame, words: int, tasks: int) -> DataFrame:
    """``node`` and its packed, sorted ``shingles``, from one text of each of the ``nodes``."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - SHINGLE_BYTES :].tobytes()
                for own in _sets(batch.column("text"), words)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "shingles"])

    wanted = nodes.select(F.col("sample.doc_id").alias("_id"), F.col("sample.text_hash").alias("_hash"), "node")
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    )
    sets = texts.select("node", "text").coalesce(tasks).mapInArrow(make, "node long, shingles binary")
    return sets.dropDuplicates(["node"]).coalesce(tasks)  # repeated rows


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // SHINGLE_BYTES, 8), dtype=np.uint8)
    out[:, :SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES)
    return out.view("<u8").ravel()


def _confirm(pairs: DataFrame, sets: DataFrame, tasks: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(batch.column(c).to_pylist() for c in ("left_set", "right_set")))
            chosen = pa.array([_similar(_unpack(one), _unpack(two)) for one, two in both], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(chosen) for c in ("a", "b")], names=["a", "b"])

    rows = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set")), "b")
    rows = rows.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set")), "a")
    return rows.select("a", "b", "left_set", "right_set").coalesce(tasks).mapInArrow(compare, "a long, b long")


def _hub_pairs(members: DataFrame, nodes: DataFrame, tasks: int) -> DataFrame:
    """Plausible pairs of a bucket's hub ``a`` and each other node ``b`` of the bucket."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = pa.array(plausible(_signatures(batch.column("left")), _signatures(batch.column("right"))))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(alive) for c in ("a", "b")], names=["a", "b"])

    pairs = members.where("node != hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    left = nodes.select(F.col("node").alias("a"), F.col("signature").alias("left"))
    right = nodes.select(F.col("node").alias("b"), F.col("signature").alias("right"))
    return pairs.distinct().join(left, "a").join(right, "b").coalesce(tasks).mapInArrow(judge, "a long, b long")


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = (one, two) if len(one) < len(two) else (two, one)
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int(np.count_nonzero(large[places] == small))
    return 100 * shared >= PERCENT * (len(one) + len(two) - shared)


def _block_links(band: int, main: int, outside: pa.StructArray, inside: pa.StructArray) -> list[tuple[int, int]]:
    """Links from nodes outside a bucket's main group to others, one for each pair of groups.

    A pair is compared only in the first band that it shares.
    """
    (x, x_root, x_sign), (y, y_root, y_sign) = (
        (v.field("node").to_numpy(), v.field("root").to_numpy(), _signatures(v.field("signature"))) for v in (outside, inside)
    )
    x_sets, y_sets = outside.field("shingles"), inside.field("shingles")
    links, linked, unpacked = [], set(), {}
    for i in range(len(x)):
        others = np.flatnonzero((y_root != x_root[i]) & ((y_root == main) | (y > x[i])))
        others = others[plausible(np.broadcast_to(x_sign[i], (len(others), HASHES)), y_sign[others])]
        agree = (y_sign[others] == x_sign[i]).reshape(len(others), HASHES // ROWS, ROWS).all(axis=2)
        own = _unpack(x_sets[i].as_py())
        for k in others[agree.argmax(axis=1) == band] if len(others) else ():
            groups = (x_root[i], y_root[k])
            if groups in linked:
                continue
            if k not in unpacked:
                unpacked[k] = _unpack(y_sets[int(k)].as_py())
            if _similar(own, unpacked[k]):
                linked.add(groups)
                links.append((int(x[i]), int(y[k])))
    return links


def _cross_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, found: DataFrame, tasks: int) -> DataFrame:
    """Links between groups that share a bucket, other than those with the bucket's hub.

    In each bucket the nodes outside its largest group are compared with all nodes of other groups,
    in blocks. Only links leave a task.
    """
    own = (
        members.where("node != hub")
        .join(found, "node", "left")
        .select("bucket", "band", "node", F.coalesce("root", "node").alias("root"))
    )
    sizes = own.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n"))
        .where("n > top.n")
        .select("bucket", F.col("top.root").alias("main"), "n", (F.col("n") - F.col("top.n")).alias("outside"))
    )
    mixed = stored(mixed.coalesce(tasks), "mixed-buckets")
    comparisons = mixed.agg(F.sum(F.col("n").cast("double") * F.col("outside"))).first()[0] or 0
    rows = own.join(mixed, "bucket").join(nodes.select("node", "signature"), "node").join(sets, "node")

    def blocks(part: DataFrame, size: str, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK))
        entries = F.collect_list(F.struct("node", "root", "signature", "shingles")).alias(name)
        return part.groupBy("bucket", "band", "main", number.alias(f"{name}_block")).agg(entries)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for band, main, outside, inside in zip(*(batch.column(c) for c in ("band", "main", "outsiders", "everyone")))
                for link in _block_links(band.as_py(), main.as_py(), outside.values, inside.values)
            ]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    outsiders = blocks(rows.where("root != main"), "outside", "outsiders")
    everyone = blocks(rows, "n", "everyone").select("bucket", "everyone")
    pairs = outsiders.join(everyone, "bucket").select("band", "main", "outsiders", "everyone")
    return pairs.coalesce(max(tasks, int(comparisons // COMPARISONS))).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``root``.

    Words are split at ASCII white space and compared without regard to the case of A-Z. Texts are
    linked when their sets of ``words``-word shingles have a similarity of 0.8 or more; a shorter text
    is one shingle. ``component_id`` is the smallest id that can be reached over links; ``root``
    tells groups apart even where ids are null or shared. A null text or one without words is linked with nothing. Repeated rows are in one group.
    """
    prints = stored(_prints(docs, words), "shingle-prints")
    tasks = tasks_for(docs.sparkSession, prints.count())
    nodes = stored(
        prints.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
        .coalesce(tasks),
        "shingle-nodes",
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // ROWS - 1)),
        lambda k: F.xxhash64(k, F.substr("signature", k * 2 * ROWS + 1, F.lit(2 * ROWS))),
    )
    entries = nodes.select("node", F.posexplode(bands).alias("band", "bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "node"), "node")).getField("node").alias("hub"), F.count("*").alias("n")
    )
    hubs = stored(hubs.where("n > 1").select("bucket", "hub").coalesce(tasks), "shared-buckets")
    members = stored(entries.join(hubs, "bucket").coalesce(tasks), "bucket-members")
    sets = stored(_shingle_sets(docs, nodes.join(members.select("node").distinct(), "node"), words, tasks), "shingle-sets")

    pairs = stored(_hub_pairs(members, nodes, tasks), "hub-pairs")
    found = components(stored(_confirm(pairs, sets, tasks), "near-links"))
    links = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = components(links.unionByName(stored(_cross_links(members, nodes, sets, found, tasks), "cross-links")))

    labelled = nodes.join(found, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    ids = stored(labelled.groupBy("root").agg(F.min("first_id").alias("component_id")).coalesce(tasks), "component-ids")
    labels = stored(labelled.join(ids, "root").select("node", "component_id", "root").coalesce(tasks), "node-components")
    return prints.join(labels, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "root",
    )


def keep_one_of_each(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Texts without words all stay. Rows that repeat an id and a text count as one document.
    """
    groups = near_duplicate_groups(docs, words)
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kept = stored(groups.where("n_shingles > 0").groupBy("root").agg(first).select("first.*"), "kept-documents")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    texts = docs.where(~blank).withColumn("_text_hash", F.xxhash64("text"))
    chosen = texts.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash").unionByName(docs.where(blank))
