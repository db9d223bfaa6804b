"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is set if it is set in over half
of the hashes of the document's word shingles.  Two documents are linked if
their fingerprints differ in at most ``max_bits`` bits.

Only distinct fingerprints are compared.  The bits are cut into
``max_bits + 2`` blocks, so two linked fingerprints agree in at least two
blocks whole; every pair of blocks is a route, and fingerprints that agree on
a route's two blocks meet in one group.  A group is a binary trie that is
joined with itself: pairs of nodes are followed down together, their
differing bits add up, and a pair over the limit is dropped with all that
lies below it.  Groups of more than ``BLOCK`` fingerprints are cut into
blocks and every pair of blocks is joined, so no task holds a whole hot
group.  A group returns links that connect what belongs together, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents, pair_blocks, staged, unused_name, whole_groups
from careerlens.operators.graph import connected_components

HASH_SEED = 42
#: Fingerprints of a group that are joined at once.
BLOCK = 2048
#: Node pairs that a task follows at once.
PAIRS_AT_ONCE = 30_000
#: Fingerprints whose groups a task joins at once.
PRINTS_AT_ONCE = 100_000


def fingerprint_text(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    ends = ends[shingle_words - 1:] or ends[-1:]
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 65536):  # long texts in pieces
        part = range(at, min(at + 65536, len(ends)))
        shingles = (joined[starts[i]: ends[i] - 1] for i in part)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(ends), bitorder="little")
    return int(majority.view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, output: str) -> DataFrame:
    """Add the fingerprint of ``text`` as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_text(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.withColumn(output, fingerprint("text"))


def follow_tries(values: np.ndarray, groups: np.ndarray, max_bits: int,
                 label: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked pairs inside each group, some at a time.

    ``values`` are distinct within a group and sorted by (group, value);
    ``groups`` holds where each group starts, and the end.  Node pairs are
    followed down in parts of at most ``PAIRS_AT_ONCE``, so memory is bounded
    even if all of a group is near.

    If only connections matter, ``label`` holds what each position is known to
    be connected to, and the caller updates it in place after each part.  Node
    pairs that are connected whole are then left out with all that lies below.
    """
    starts, ends = groups[:-1], groups[1:]
    waiting = [(63, (starts, ends, starts, ends, np.zeros(len(starts), dtype=np.int8)))]
    while waiting:
        bit, pairs = waiting.pop()
        if len(pairs[0]) > PAIRS_AT_ONCE:
            waiting.append((bit, tuple(x[PAIRS_AT_ONCE:] for x in pairs)))
            pairs = tuple(x[:PAIRS_AT_ONCE] for x in pairs)
        if label is not None:
            changes = np.cumsum(np.diff(label, prepend=label[:1]) != 0)
            a0, a1, b0, b1, _ = pairs
            apart = (label[a0] != label[b0]) | (changes[a0] != changes[a1 - 1]) | (changes[b0] != changes[b1 - 1])
            pairs = tuple(x[apart] for x in pairs)
        a0, a1, b0, b1, wrong = pairs
        same = a0 == b0
        if bit < 0:
            yield a0[~same], b0[~same]
            continue
        single = ~same & (a1 - a0 == 1) & (b1 - b0 == 1)
        near = single.nonzero()[0]
        near = near[np.bitwise_count(values[a0[near]] ^ values[b0[near]]) <= max_bits]
        if len(near):
            yield a0[near], b0[near]
        go = ~single & ~(same & (a1 - a0 == 1))
        a0, a1, b0, b1, wrong, same = (x[go] for x in (a0, a1, b0, b1, wrong, same))
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        # A node's zeros come before its ones.  A node joined with itself
        # needs its mixed pair once.
        children = [(a0, am, b0, bm, wrong), (am, a1, bm, b1, wrong), (a0, am, bm, b1, wrong + 1)]
        other = ~same
        children.append(tuple(x[other] for x in (am, a1, b0, bm, wrong + 1)))
        a0, a1, b0, b1, wrong = (np.concatenate(x) for x in zip(*children))
        keep = (a1 > a0) & (b1 > b0) & (wrong <= max_bits)
        waiting.append((bit - 1, tuple(x[keep] for x in (a0, a1, b0, b1, wrong))))


def join_tries(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked pairs inside each group at once; see ``follow_tries``."""
    none = np.zeros(0, dtype=np.int64)
    left, right = zip((none, none), *follow_tries(values, groups, max_bits))
    return np.concatenate(left), np.concatenate(right)


def least_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the least one that its links lead to."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        updated = label.copy()
        np.minimum.at(updated, left, least)
        np.minimum.at(updated, right, least)
        np.minimum.at(updated, label[left], least)
        np.minimum.at(updated, label[right], least)
        updated = updated[updated]
        if (updated == label).all():
            return label
        label = updated


def _links_of_groups(rows: pd.DataFrame, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links inside whole groups, some groups at a time."""
    values = rows["fp"].to_numpy().view(np.uint64)
    _, group = np.unique(rows[["key", "pair"]].to_numpy(), axis=0, return_inverse=True)
    order = np.lexsort((values, group))
    values, group, owner = values[order], group[order], rows["owner"].to_numpy()[order]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
    part = starts[:-1] // PRINTS_AT_ONCE
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        first, end = starts[own[0]], starts[own[-1] + 1]
        label = np.arange(end - first)
        for left, right in follow_tries(values[first:end], starts[own[0]: own[-1] + 2] - first, max_bits, label):
            # What is connected so far counts as links too.
            known = np.flatnonzero(label != np.arange(len(label)))
            label[:] = least_connected(len(label), np.concatenate([known, left]), np.concatenate([label[known], right]))
        linked = np.flatnonzero(label != np.arange(end - first))
        if len(linked):
            yield pd.DataFrame({"src": owner[first + linked], "dst": owner[first + label[linked]]})


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``src``, ``dst`` between owners of near fingerprints.

    ``prints`` has distinct ``fp`` (long), each with an ``owner`` (long).
    Owners within reach of each other over near fingerprints are connected.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        return F.shiftrightunsigned("fp", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1)

    routes = [F.xxhash64(F.lit(r), block(i), block(j)) for r, (i, j) in enumerate(combinations(range(blocks), 2))]
    routed = prints.select("fp", "owner", F.explode(F.array(*routes)).alias("key"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "pair"]):
            yield from _links_of_groups(rows, max_bits)

    paired = pair_blocks(routed, "key", "fp", BLOCK)
    return paired.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInPandas(
        links, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included.  ``docs`` needs ``doc_id`` (integer) and ``text``; other columns
    are ignored.  Null and empty texts have fingerprint zero and are linked
    like any other.
    """
    prints = staged(add_fingerprints(docs.select("doc_id", "text"), shingle_words, "fp").select("doc_id", "fp"),
                    "fingerprints")
    owners = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("owner")), "fingerprint-owners")
    groups = connected_components(fingerprint_links(owners.dropna(), max_bits))
    component = owners.join(groups, F.col("owner") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(component, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents left when one of each group of near duplicates stays:
    the one with the smallest ``doc_id``.  All columns are kept."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = unused_name(docs, "dropped_id")
    others = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(dropped))
    return docs.join(others, docs["doc_id"] == F.col(dropped), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(load_documents(spark, tables_dir))
