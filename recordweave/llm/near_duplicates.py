"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Sets are grouped in overlapping bands of size.  Two similar sets of a band differ
in a bounded number of shingles, so when a hash deals all possible shingles into
more segments than that, some segments must agree.  Each band is allocated either
exact segments, of which a set indexes only the fullest ones it needs, or fewer,
larger segments together with all subsets that lack one shingle, whichever the
cost model expects to be cheaper.  Sets that share an index entry are first
compared by short counts of their shingles, which rule out most pairs that are
not similar; the others are verified on their full shingle sets.

Copies and groups cost linear work: equal sets are one node, the members of an
entry are first compared with one of them, its pivot, and then only sets around
a pivot that are not yet connected are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.llm.shingles import mixed, shingle_set, texts_of
from recordweave.llm.tables import checked, read
from recordweave.operators.groups import connected_groups
from recordweave.session import cut_lineage

# Chance that a shingle of one document also stands in a given other one, for the cost model only.
SHARED_RATE = 0.005
# Sets around one pivot are compared in blocks of at most about so many sets and bytes of shingles.
BLOCK_SETS, BLOCK_BYTES = 1000, 32_000_000


class Band(NamedTuple):
    """Sets of ``low`` to ``high`` shingles, dealt into ``segments``; ``deletions``: subsets that lack one shingle count too."""

    low: int
    high: int
    segments: int
    deletions: bool


def most_differences(a: int, b: int, percent: int) -> int:
    """Shingles in just one of two sets of sizes ``a`` and ``b``, at most, when their similarity is ``percent``."""
    return (100 - percent) * (a + b) // (100 + percent)


def size_bands(largest: int, percent: int, documents: int) -> list[Band]:
    """Bands that put any two similar sets of at most ``largest`` shingles into a common one."""
    bands, low = [], 1
    while not bands or bands[-1].high < largest:
        high = 2 * low + 1
        differences = most_differences(high, high, percent)
        exact, loose = differences + 1 + differences // 4 + 1, differences // 2 + 1
        size = (low + high) / 2
        cost_exact = (differences + 1) * (1 + documents * SHARED_RATE ** (size / exact))
        cost_loose = (size + loose) * (1 + documents * SHARED_RATE ** (size / loose - 1))
        bands.append(Band(low, high, loose, True) if cost_loose < cost_exact else Band(low, high, exact, False))
        low = -(-percent * (high + 1) // 100)
    return bands


def index_entries(shingles: np.ndarray, bands: list[Band], percent: int) -> np.ndarray:
    """The index entries of one set: any two similar, unequal sets have at least one in common."""
    size, found = len(shingles), []
    for number, band in enumerate(bands):
        largest = min(band.high, 100 * size // percent)
        if not band.low <= size <= band.high or not most_differences(size, largest, percent):
            continue
        segment = (shingles >> np.uint64(20)) % np.uint64(band.segments)
        order = np.argsort(segment, kind="stable")
        filled, starts, counts = np.unique(segment[order], return_index=True, return_counts=True)
        sums, sizes = np.zeros(band.segments, np.uint64), np.zeros(band.segments, np.int64)
        sums[filled.astype(np.int64)] = np.add.reduceat(shingles[order], starts)
        sizes[filled.astype(np.int64)] = counts
        places = mixed(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 32 | 1))
        whole = mixed(places + sums)
        if band.deletions:
            at = segment.astype(np.int64)
            found += [whole, mixed(places[at] + sums[at] - shingles)]
        else:
            # All but so many segments agree, so the fullest ones of both sets, in an order that
            # depends on the segment's content only, have one in common.
            need = most_differences(size, largest, percent) + 1
            found.append(whole[np.lexsort((whole, -sizes))[:need]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of each document; equal sets have equal ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, len(shingles), _set_id(shingles))
                     for doc_id, text in texts_of([batch]) for shingles in [shingle_set(text, words)]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, set_id long")


def _indexed(docs: DataFrame, words: int, percent: int, bands: list[Band]) -> DataFrame:
    """``set_id, entry``: a row for each index entry of each document's set."""

    def rows(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(e) for _, e in found])
        return pa.RecordBatch.from_pydict({"set_id": ids, "entry": np.concatenate([e for _, e in found]).view(np.int64)})

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for _, text in texts_of(batches):
            shingles = shingle_set(text, words)
            if len(shingles):
                found.append((_set_id(shingles), index_entries(shingles, bands, percent)))
                held += len(found[-1][1])
            if held > 100_000:
                yield rows(found)
                found, held = [], 0
        if found:
            yield rows(found)

    return docs.select("doc_id", "text").mapInArrow(entries, "set_id long, entry long")


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _of_sets(docs: DataFrame, wanted: DataFrame, words: int, value: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """``set_id`` and the bytes of ``value`` of its shingles, from the text of one document (``doc_id``) of each wanted set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in texts_of(batches):
            shingles = shingle_set(text, words)
            yield pa.RecordBatch.from_pydict({"set_id": pa.array([_set_id(shingles)], pa.int64()),
                                              name: pa.array([value(shingles).tobytes()], pa.binary())})

    return (docs.select("doc_id", "text").join(checked(wanted.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(sets, f"set_id long, {name} binary"))


def shingle_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall to each of ``n / 2`` to ``n`` places, as bytes: about a tenth of the full set's size."""
    width = 1 << (len(shingles).bit_length() - 1)
    places = (shingles >> np.uint64(20)) % np.uint64(width)
    return np.minimum(np.bincount(places.astype(np.int64), minlength=width), 255).astype(np.uint8)


def folded(counts: np.ndarray, width: int) -> np.ndarray:
    """Counts over ``width`` places from counts over as many or more."""
    return np.minimum(counts.reshape(-1, width).sum(0, dtype=np.int64), 255).astype(np.int16)


def may_be_similar(a: np.ndarray, size_a: int, b: np.ndarray, size_b: int, percent: int) -> bool:
    """Whether the counts of two sets allow them to be similar; similar sets always pass."""
    if 100 * min(size_a, size_b) < percent * max(size_a, size_b):
        return False
    width = min(len(a), len(b))
    return int(np.abs(folded(a, width) - folded(b, width)).sum()) <= most_differences(size_a, size_b, percent)


def with_possible_links(counts: list[np.ndarray], sizes: np.ndarray, components: np.ndarray, percent: int) -> np.ndarray:
    """For each set, whether its counts allow it to be similar to a set of another component."""
    widths, found = np.fromiter(map(len, counts), np.int64, len(counts)), np.zeros(len(counts), bool)
    for width in np.unique(widths):
        # A similar set is at most 100 / percent times as large.
        at = np.flatnonzero((widths >= width) & (widths * percent < 200 * width))
        table = np.stack([folded(counts[i], width) for i in at])
        for row in np.flatnonzero(widths[at] == width):
            i = at[row]
            others = np.flatnonzero(components[at] != components[i])
            near = np.abs(table[others] - table[row]).sum(1) <= most_differences(sizes[at[others]], sizes[i], percent)
            found[at[others[near]]] = True
            found[i] |= near.any()
    return found


def _possible(pairs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that their counts allow to be similar, found before any full set moves."""

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, size_a: pd.Series, b: pd.Series, size_b: pd.Series) -> pd.Series:
        return pd.Series([may_be_similar(np.frombuffer(x, np.uint8), n, np.frombuffer(y, np.uint8), m, percent)
                          for x, n, y, m in zip(a, size_a, b, size_b)], dtype=bool)

    left = counts.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("counts").alias("of_a"))
    right = counts.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("counts").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").filter(possible("of_a", "size_a", "of_b", "size_b")).select("a", "b")


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out[i] = 100 * common >= percent * (len(both) - common)
        return pd.Series(out)

    left = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").filter(linked("of_a", "of_b")).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """``set_id, component`` of every linked set."""
    edges = links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    return connected_groups(edges).withColumnRenamed("node", "set_id")


def links_within(sets: list[np.ndarray], components: list[int], percent: int) -> list[tuple[int, int]]:
    """Places of similar sets that connect different components, each connection named once."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_value = np.argsort(codes, kind="stable")
    holders, starts = owners[by_value], np.searchsorted(codes[by_value], np.arange(len(values) + 1))
    labels, found = np.array(components), []
    ends = np.cumsum(sizes)
    for i in range(len(sets)):
        shared = [holders[starts[c]:starts[c + 1]] for c in codes[ends[i] - sizes[i]:ends[i]]]
        common = np.bincount(np.concatenate(shared), minlength=len(sets))
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar & (labels != labels[i])):
            if labels[j] != labels[i]:
                found.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
    return found


def _possible_around_pivots(pairs: DataFrame, groups: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Sets that share a pivot ``a`` with one that they are not connected to but may be similar to.

    Returns ``a, x, y, set_id, component``.  A pivot with many sets is split: each
    set goes to one block and meets every other block in a task of its own, ``x, y``.
    """
    around = pairs.withColumnRenamed("b", "set_id").join(groups, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    around = around.join(counts.select("set_id", "size"), "set_id")
    unfinished = around.groupBy("a").agg(
        F.min("component").alias("first"), F.max("component").alias("last"),
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(8 * F.col("size")) / BLOCK_BYTES)).alias("blocks"),
    ).filter(F.col("first") < F.col("last")).select("a", "blocks")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    met = (around.join(unfinished, "a").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("a", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "set_id", "component"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        found = with_possible_links([np.frombuffer(c, np.uint8) for c in rows["counts"]], rows["size"].to_numpy(),
                                    rows["component"].to_numpy(), percent)
        return rows.loc[found, ["a", "x", "y", "set_id", "component"]]

    return met.join(counts, "set_id").groupBy("a", "x", "y").applyInPandas(choose, "a long, x long, y long, set_id long, component long")


def _links_around_pivots(met: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each ``a, x, y`` that are not connected, as ``a, b``.

    Only connections come out, at most one for each set, never all pairs.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].tolist()
        found = links_within([np.frombuffer(x, np.uint64) for x in rows["shingles"]], rows["component"].tolist(), percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return met.join(full, "set_id").groupBy("a", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by similar shingle sets.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Two documents link when the
    sets of their distinct runs of ``words`` words share at least ``percent``
    hundredths of their union; equal sets always do.  A text with fewer words is
    one run; a null or blank text has no set and links with nothing.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of
    its group, for every row; repeated rows stay and share their group.
    """
    sizes = docs.agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("longest")).first()
    bands = size_bands((sizes.longest or 0) // 2 + 1, percent, sizes.n)
    sets = cut_lineage(_shingle_sets(docs, words))

    # The entries are many times the size of what they lead to: they move once, and only shared ones are kept.
    of_entry = Window.partitionBy("entry")
    members = cut_lineage(_indexed(docs, words, percent, bands)
                          .select("set_id", F.min("set_id").over(of_entry).alias("pivot"), F.max("set_id").over(of_entry).alias("last"))
                          .filter(F.col("pivot") < F.col("last")).select("set_id", "pivot").distinct())
    wanted = cut_lineage(members.select("set_id").distinct().join(sets, "set_id").groupBy("set_id")
                         .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size")))
    counts = cut_lineage(_of_sets(docs, wanted, words, shingle_counts, "counts").join(wanted.select("set_id", "size"), "set_id"))

    def full(ids: DataFrame) -> DataFrame:
        return cut_lineage(_of_sets(docs, wanted.join(ids.distinct(), "set_id", "left_semi"), words, np.asarray, "shingles"))

    # First every set against the smallest set id of each of its entries: equal or slightly edited
    # copies in any number are connected by as many links as there are copies.
    pairs = members.filter(F.col("pivot") < F.col("set_id")).select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))
    possible = cut_lineage(_possible(pairs, counts, percent))
    ids = possible.select(F.explode(F.array("a", "b")).alias("set_id"))
    links = cut_lineage(_similar(possible, full(ids), percent))
    groups = _groups(links)
    # Then the sets that share a pivot, where they are not all connected yet.
    met = cut_lineage(_possible_around_pivots(pairs, groups, counts, percent))
    links = links.unionByName(_links_around_pivots(met, full(met.select("set_id")), percent))
    groups = _groups(links)

    # A group is named by its smallest document, found over the sets it holds.
    smallest = sets.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = smallest.join(groups, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = named.select("set_id", "component").join(names, "component").select("set_id", "component_id")
    return (sets.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, named by their smallest member."""
    return near_duplicate_groups(read(spark, location, "documents"), words=4, percent=85)
