"""Near-duplicate documents by SimHash fingerprints within a few bits.

The search follows the general pigeonhole principle. Bits that tend to agree are put
into the same part, so that parts differ in how well they divide the corpus. Each
part i gets its own threshold t[i], with sum(t[i] + 1) = distance + 1, so two
fingerprints within the distance agree to t[i] bits in at least one part. Dynamic
programming picks the thresholds with the least expected work for candidates and probes; a part that
divides badly gets -1 and is not probed at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.llm.arrays import LOWER, SPACES, slices, utf8, words
from searchcredit.llm.components import components
from searchcredit.llm.rows import row_key, whole
from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize

PARTS = 4
#: Fingerprints on which correlations and candidate counts are estimated.
SAMPLE = 20_000
#: What comparing two fingerprints costs, in rows shuffled.
COMPARISON = 0.001
#: Members of a bucket that are compared with each other; larger buckets go by shared neighbours.
BUCKET = 2_000


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``row_key``, ``doc_id`` and the 64-bit ``bits`` (as a long) of every document.

    Words are runs of non-space characters with A-Z lower-cased. A document of fewer
    words than a shingle counts as one shingle; one without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = fingerprint(batch["text"], shingle)
            yield pa.RecordBatch.from_arrays([batch["row_key"], batch["doc_id"], pa.array(bits.view(np.int64))], ["row_key", "doc_id", "bits"])

    plain = docs.select(row_key(docs).alias("row_key"), docs["doc_id"], docs["text"].cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in plain.schema}
    return plain.mapInArrow(run, f"row_key {kinds['row_key']}, doc_id {kinds['doc_id']}, bits long")


def fingerprint(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprints of a column of texts."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, ~SPACES)
    n = np.diff(first)
    # the words again, with one space after each
    sizes = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.full(at[-1], 0x20, np.uint8)
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)
    inner = np.ones(at[-1], bool)
    inner[at[1:] - 1] = False
    joined[inner] = data[source[inner]]
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), count)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    end = np.minimum(begin + shingle, first[row + 1])
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist(), strict=True)), np.uint64, len(row))
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        edges = (np.cumsum(count) - count)[some]
        # two counters of 32 bits in each sum: one for the bit, one for the bit 32 places up
        pair = np.uint64(0x0000000100000001)
        for bit in range(32):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & pair, edges)
            for place, n_ones in ((bit, ones & np.uint64(0xFFFFFFFF)), (bit + 32, ones >> np.uint64(32))):
                out[some] |= (2 * n_ones.astype(np.int64) > count[some]).astype(np.uint64) << np.uint64(place)
    return out


def correlated_parts(sample: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """The 64 bit positions in ``parts`` groups of equal size, correlated bits together.

    Each group starts from the free bit that is correlated most with the others and
    takes in the free bits closest to what it has.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    close = np.abs(bits.T @ bits) / scale / scale[:, None]
    free, groups = set(range(64)), []
    for left in range(parts, 0, -1):
        rest = sorted(free)
        group = [max(rest, key=lambda b: close[b, rest].sum())]
        while len(group) < len(rest) // left:
            group.append(max(free - set(group), key=lambda b: (close[b, group].sum(), -b)))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def values(bits: np.ndarray, part: list[int]) -> np.ndarray:
    """The bits of one part, moved together."""
    out = np.zeros(len(bits), np.uint64)
    for to, bit in enumerate(part):
        out |= ((bits >> np.uint64(bit)) & np.uint64(1)) << np.uint64(to)
    return out


def allocate(sample: np.ndarray, parts: list[list[int]], distance: int) -> list[int]:
    """Thresholds of the parts, -1 or more, with sum(t + 1) = distance + 1 and the least work for probes and candidates."""
    costs = []
    for part in parts:
        own = values(sample, part)
        found, counts = np.unique(own, return_counts=True)
        row = [0.0]
        near = float((counts.astype(float) ** 2).sum())
        for t in range(distance + 1):
            if t:
                for flips in combinations(range(len(part)), t):
                    other = found ^ np.uint64(sum(1 << b for b in flips))
                    at = np.minimum(np.searchsorted(found, other), max(len(found) - 1, 0))
                    near += float((counts * counts[at] * (found[at] == other)).sum()) if len(found) else 0
            probes = sum(len(list(combinations(range(len(part)), k))) for k in range(t + 1))
            row.append(COMPARISON * near + len(sample) * probes)
        costs.append(row)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        best = {
            total: min((best[total - take][0] + row[take], [*best[total - take][1], take - 1]) for take in range(total + 1) if total - take in best)
            for total in range(distance + 2)
        }
    return best[distance + 1][1]


def links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` between distinct fingerprints (column ``bits``) that join everything within ``distance``.

    Not every close pair is listed, but any two close fingerprints are connected by
    the edges. A bucket of up to BUCKET members is compared in full inside its task.
    A larger one is linked by way of shared neighbours, which takes a row for each member
    and way of flipping half the distance, never a pair.
    """
    sample = distinct.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    parts = correlated_parts(sample)
    limits = allocate(sample, parts, distance)

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["bits"].to_numpy(np.int64).view(np.uint64)
            for k, (part, limit) in enumerate(zip(parts, limits, strict=True)):
                own = values(bits, part)
                for flipped in range(limit + 1):
                    for flips in combinations(range(len(part)), flipped):
                        bucket = own ^ np.uint64(sum(1 << b for b in flips))
                        yield pd.DataFrame({"part": k, "bucket": bucket.view(np.int64), "bits": bits.view(np.int64), "own": flipped == 0})

    probes = materialize(distinct.select("bits").mapInPandas(probe, "part int, bucket long, bits long, own boolean"), "probes")
    sizes = probes.groupBy("part", "bucket").agg(F.count("*").alias("n"), F.bool_or("own").alias("any_own")).where("n > 1 and any_own")
    sized = probes.join(sizes, ["part", "bucket"])

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame])
            key = frame[["part", "bucket"]].to_numpy()
            edges = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            held = frame.iloc[edges[-1] :]
            yield from _close(frame["bits"].to_numpy(np.int64).view(np.uint64), edges, distance)
        if held is not None:
            yield from _close(held["bits"].to_numpy(np.int64).view(np.uint64), np.array([0, len(held)]), distance)

    small = sized.where(F.col("n") <= BUCKET).select("part", "bucket", "bits").repartition("part", "bucket").sortWithinPartitions("part", "bucket")
    pairs = small.mapInPandas(verify, "a long, b long")
    large = sized.where(F.col("n") > BUCKET).select("bits").distinct()
    return pairs.union(_by_neighbours(large, distance))


def _close(bits: np.ndarray, edges: np.ndarray, distance: int) -> Iterator[pd.DataFrame]:
    """For each group, which starts at an edge and ends at the next: every member with the first one close to it, tree by tree."""
    sizes = np.diff(edges)
    # groups of two in one go
    twos = edges[:-1][sizes == 2]
    near = np.bitwise_count(bits[twos] ^ bits[twos + 1]) <= distance
    found = [(bits[twos][near], bits[twos + 1][near])]
    for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        group = np.unique(bits[start : start + size])
        seen = np.zeros(len(group), bool)
        for root in range(len(group)):
            if seen[root]:
                continue
            seen[root], front = True, [root]
            while front:
                x = front.pop()
                new = np.flatnonzero(~seen & (np.bitwise_count(group ^ group[x]) <= distance))
                seen[new] = True
                front += new.tolist()
                if len(new):
                    found.append((np.full(len(new), group[x]), group[new]))
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
    if len(a):
        yield pd.DataFrame({"a": a, "b": b})


def _by_neighbours(members: DataFrame, distance: int) -> DataFrame:
    """Link each fingerprint to every value within half the distance.

    Two fingerprints within the distance have such a value in common, and those that
    share one are within the distance, so for an even distance this is exact. An odd
    one flips a bit more on one side: values are tagged by side.
    """
    near, far = distance // 2, distance - distance // 2

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["bits"].to_numpy(np.int64).view(np.uint64)
            for flipped in range(far + 1):
                for flips in combinations(range(64), flipped):
                    other = bits ^ np.uint64(sum(1 << b for b in flips))
                    yield pd.DataFrame({"value": other.view(np.int64), "bits": bits.view(np.int64), "near": flipped <= near})

    reached = members.mapInPandas(run, "value long, bits long, near boolean")
    if near == far:
        least = reached.groupBy("value").agg(F.min("bits").alias("a"), F.max("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
        return reached.join(least.select("value", "a"), "value").where("a <> bits").select("a", F.col("bits").alias("b")).distinct()
    least = reached.where("near").groupBy("value").agg(F.min("bits").alias("a"))
    return reached.join(least, "value").where("a <> bits").select("a", F.col("bits").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``row_key``, ``doc_id``, ``bits``, ``component`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id among all that links lead to, and
    ``component`` the smallest fingerprint there, as a long. Nulls and empty texts have fingerprint 0 and are linked like others. A null doc_id counts
    only where a component has no other. An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    # equal fingerprints collapse first, so copies never meet in a bucket
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    found = components(links(distinct, distance))
    group = distinct.join(found, distinct["bits"] == found["node"], "left").select("bits", "least", F.coalesce("component", "bits").alias("component"))
    group = materialize(group, "fingerprint_groups")
    least = group.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = group.join(least, "component").select("bits", "component", "component_id")
    return prints.join(classes, "bits").select("row_key", "doc_id", "bits", "component", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: 3-word shingles, 2 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, columns unchanged.

    The row with the smallest doc_id stays (a null id is the smallest); among rows
    with that id, the one with the smallest text hash; among repeated rows, one.
    """
    first = near_duplicates(docs, shingle, distance).groupBy("component").agg(F.min("row_key").alias("row_key"))
    rows = docs.select(row_key(docs).alias("row_key"), whole(docs).alias("row"))
    kept = rows.join(first, "row_key", "left_semi")
    copies = Window.partitionBy("row_key").orderBy("row_key")
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")
