"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Two fingerprints link when at most ``distance`` bits
differ.

The bits are grouped into partitions, correlated bits together.  Partition i
gets its own threshold t_i, where the sum of all (t_i + 1) is distance + 1: of
two linked fingerprints, at least one partition then differs in at most t_i bits.
Dynamic programming picks the thresholds (-1 leaves a partition out) with the
least expected work, estimated from all fingerprints.  Values that differ in at most t bits
agree once those bits are masked, so each fingerprint is filed under its masked
values, and only fingerprints in the same file are compared.
"""

from __future__ import annotations

from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.components import connected_components
from quiver.llm.texts import drop_copies, join_by_key, map_texts, stored
from quiver.runtime import ship_package

SHINGLE = 4
DISTANCE = 4
SEED = 42
PARTNERS = 16  # others that each fingerprint meets, to estimate how many agree in a partition; results do not depend on it
KEY_COST = 500  # comparing so many pairs takes as long as filing a fingerprint under one more value
FILE_ROWS = 4096  # larger files are compared block by block

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text; words are lower-cased in A-Z and parted by ASCII white space; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    last = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return sum(1 << k for k in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, keep=("doc_id",), text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The columns ``keep`` in a struct ``row``, then ``fingerprint`` (bigint, the 64 bits as a signed number)."""

    def start():
        return lambda texts: (pa.array(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64)),)

    return map_texts(docs, start, "fingerprint bigint", keep, text)


def mask_of(bits) -> int:
    return sum(1 << b for b in bits)


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """For each two bits, how many fingerprints have both set; then the number of fingerprints."""
    bits = ((prints[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    return np.append((bits.T @ bits).ravel(), len(prints)).astype(np.int64)


def distance_counts(prints: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """For each group of bits, how many pairs differ in 0, 1, ... 64 of them; each fingerprint meets the next few."""
    counts = np.zeros((len(groups), 65), np.int64)
    for step in range(1, min(PARTNERS + 1, len(prints))):
        differ = prints[step:] ^ prints[:-step]
        for g, group in enumerate(groups):
            counts[g] += np.bincount(np.bitwise_count(differ & np.uint64(mask_of(group))), minlength=65)
    return counts.ravel()


def summed(nodes: DataFrame, count) -> np.ndarray:
    """The sum of the arrays that ``count`` returns for the fingerprints of each batch."""

    def run(batches):
        total = sum(count(batch.column("fingerprint").to_numpy().view(np.uint64)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])

    parts = nodes.select("fingerprint").mapInArrow(run, "place bigint, n bigint")
    return np.array([r["n"] for r in parts.groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()], np.int64)


def group_bits(counts: np.ndarray, partitions: int) -> list[list[int]]:
    """Bit positions in equal groups; each begins with the bit most correlated with the rest and takes its closest ones."""
    both = counts[:-1].reshape(64, 64) / counts[-1]
    spread = both - np.outer(np.diag(both), np.diag(both))
    norm = np.sqrt(np.diag(spread)) + 1e-9
    close = np.abs(spread / np.outer(norm, norm))
    free, groups = set(range(64)), []
    for size in (len(part) for part in np.array_split(np.arange(64), partitions)):
        left = sorted(free)
        group = [max(left, key=lambda b: close[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: close[b, group].sum()))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with sum(t + 1) = distance + 1 at the least total cost; costs[i][t + 1] is that of partition i at t."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (total + cost[more], [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[distance + 1]


def search_masks(sum_over, distance: int) -> list[int]:
    """The masks under which fingerprints are filed.

    ``sum_over(count)`` returns the sum of ``count(fingerprints)`` over all of them.
    """
    counts = sum_over(bit_counts)
    layouts = [group_bits(counts, partitions) for partitions in range(1, distance + 2)]
    groups = list(chain(*layouts))
    pairs = sum_over(lambda prints: distance_counts(prints, groups)).reshape(-1, 65)
    within = iter(np.cumsum(pairs, axis=1) / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    plans = []
    for layout in layouts:
        costs = []
        for group, share in zip(layout, within):
            cost = [0.0]
            for t in range(distance + 1):
                chance = sum(comb(len(group), k) for k in range(t + 1)) / 2 ** len(group)
                cost.append(comb(len(group), t) * KEY_COST + float(counts[-1]) * max(chance, float(share[t])))
            costs.append(cost)
        plans.append((*allocate(costs, distance), layout))
    _, thresholds, layout = min(plans)
    return [
        mask_of(b for b in group if b not in hidden)
        for group, t in zip(layout, thresholds)
        if t >= 0
        for hidden in combinations(group, t)
    ]


def link_files(files: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a file which are near each other, directly or through others.

    ``files`` is sorted.  Row i meets row i + 1 of its file, then i + 2, and so
    on.  What has met is joined at once, so that no list of all pairs arises.
    """
    parent = np.arange(len(prints))
    _, starts, sizes = np.unique(files, return_index=True, return_counts=True)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(prints))  # rows of the file from here on
    rows = np.arange(len(prints))
    step = 1
    while len(rows := rows[left[rows] > step]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        while len(near):
            a, b = parent[near], parent[near + step]
            near = near[a != b]
            a, b = parent[near], parent[near + step]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent = up
        step += 1
    child = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[child], prints[parent[child]]


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values of ``nodes`` at most ``distance`` bits apart."""
    ship_package(nodes.sparkSession)
    if nodes.limit(2).count() < 2:
        return nodes.sparkSession.createDataFrame([], "a bigint, b bigint")
    masks = search_masks(lambda count: summed(nodes, count), distance)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    filed = nodes.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])))
    filed = filed.select("fingerprint", F.col("pos").alias("mask"), F.col("col").alias("value"))
    large = filed.groupBy("mask", "value").count().where(F.col("count") > FILE_ROWS)
    blocks = large.select("mask", "value", F.ceil(F.col("count") / FILE_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (
        filed.join(blocks, ["mask", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("fingerprint", "mask", "value", own.alias("own"), other)
        .select("fingerprint", F.xxhash64("mask", "value", F.least("own", "other"), F.greatest("own", "other")).alias("file"))
    )

    def link(batches):
        held_files, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is None:
                whole = len(held)
            else:
                held_files = np.concatenate([held_files, batch.column("file").to_numpy()])
                held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
                whole = int(np.searchsorted(held_files, held_files[-1])) if len(held_files) else 0  # the last may go on
            if whole:
                a, b = link_files(held_files[:whole], held[:whole], distance)
                held_files, held = held_files[whole:], held[whole:]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("file").sortWithinPartitions("file").mapInArrow(link, "a bigint, b bigint")


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """For every row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that can be reached over links between
    fingerprints that differ in at most ``distance`` bits.  Null and empty texts
    have fingerprint zero and link like any other.  Repeated rows come out
    repeated, in one component.
    """
    prints = fingerprints(docs.withColumnRenamed(key, "doc_id"), ("doc_id",), text, shingle)
    prints = stored(prints.select("row.doc_id", "fingerprint"), "simhashes")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "simhashes")
    groups = connected_components(near_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    members = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    places = members.join(smallest, "component").select("fingerprint", "component_id", "size")
    return join_by_key(prints, places, "fingerprint", prints.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near copies, with its columns: that of the smallest id, whatever ids the others have."""

    def copies(rows):
        return near_copies(rows, key="place").where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("place"))

    return drop_copies(docs, text, key, copies)
