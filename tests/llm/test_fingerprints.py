"""Order MinHash signatures against a plain version, and blocks of uneven ids."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from careerlens.llm import fingerprints


def _hash(*parts) -> int:
    """Upper 36 bits of the chained hash; each part is a text or (number, bytes)."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part.encode() if isinstance(part, str) else part[0].to_bytes(part[1], "little"), state)
    return state >> 28


def _signature(text: str) -> set[str]:
    tokens = re.findall(r"[^\x20\x09-\x0D]{1,12}", text)
    seen, buckets = Counter(), defaultdict(list)
    for place in range(max(len(tokens) - 2, 1) if tokens else 0):
        kmer = _hash(*tokens[place:place + 3])
        rank = _hash((kmer, 8), (seen[kmer], 4))
        seen[kmer] += 1
        buckets[rank >> 30].append((rank, place))
    codes = set()
    for bucket, ranks in buckets.items():
        in_text_order = sorted(sorted(ranks)[:2], key=lambda r: r[1])
        codes.add(f"{bucket:02x}{_hash(*((rank, 8) for rank, _ in in_text_order)) >> 24:03x}")
    return codes


def test_signature_equals_plain_version(spark):
    texts = ["", "one", "two words", "a b c", "x" * 100, "la la la " * 50, "über Straße 日本語のテキストです。 𝔘 end",
             " ".join(f"w{i * i % 97}" for i in range(900))]
    found = fingerprints.add_signature(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "codes")
    for row in found.collect():
        assert len(row.codes) == len(set(row.codes))
        assert set(row.codes) == _signature(row.text)


def test_uneven_ids_make_bounded_blocks_and_keep_order(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURS", 20)
    ids = [-7, *range(300), *range(10**6, 10**6 + 900, 3), 10**12, 10**15, 10**17]
    docs = spark.createDataFrame([(i, f"text of {i} " * 4) for i in ids], "doc_id long, text string")
    blocks = fingerprints.in_neighbour_blocks(docs).groupBy("block").agg(
        F.count_if(~F.col("copy")).alias("own"), F.count_if("copy").alias("copies")).collect()
    assert all(0 < b.own <= 20 and b.copies == 1 for b in blocks)
    assert sum(b.own for b in blocks) == len(ids)
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    for one, after in zip(ids, [*ids[1:], ids[0]]):
        own, follower = _signature(f"text of {one} " * 4), _signature(f"text of {after} " * 4)
        assert got[one].near_next == len(own & follower) / len({code[:2] for code in own | follower})


def test_missing_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, "lost words here"), (None, None), (3, "b b b b"), (3, "a a a a"), (5, None)]
    got = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in got) == {None: 2, 3: 2, 5: 1}
    assert all(r.near_edited is not None and r.near_next is not None and r.edited_sha256 for r in got)
    lost = fingerprints.fingerprint_documents(spark.createDataFrame(rows[:2], "doc_id long, text string"))
    assert lost.count() == 2
