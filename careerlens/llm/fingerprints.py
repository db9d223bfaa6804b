"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers (runs of three tokens) are numbered by occurrence, so
repeats count.  Hashing spreads the numbered k-mers over 64 buckets; each
bucket selects its two minimal ones, puts them back in text order and hashes
the pair.  Two texts agree in a bucket if they share both k-mers in the same
order, so moved passages count as edits, which a plain MinHash would miss.

Everything is built from Spark SQL functions.  Tokens end at ASCII white
space and after 12 characters, so texts without spaces have k-mers too.  A
null text counts as empty; an empty text has an empty fingerprint, and is like
another empty text only.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents, staged

TOKEN = r"[^\x20\x09-\x0D]{1,12}"
TOKENS_PER_KMER = 3
BUCKET_BITS = 6
#: Bits for a k-mer's place; no text that fits a row has more tokens.
PLACE_BITS = 28
#: Documents, in order of id, that one window frame holds.
NEIGHBOURS = 2000


def _packed(number: Column, place: Column) -> Column:
    """The upper bits of a hash above a k-mer's place in the text: one long
    sorts by hash, then place, without a comparison of structs."""
    return number.bitwiseAND(-1 << PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, PLACE_BITS)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND((1 << PLACE_BITS) - 1)


def _bucket(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BUCKET_BITS)


def add_signature(df: DataFrame, text: str, output: str) -> DataFrame:
    """Add ``output``: an array of 5-digit hex codes, one per bucket in use.

    The first two digits name the bucket, the others hash its ordered pair.
    """
    tokens, kmers, runs, ranked, least = (
        f"{output}_{step}" for step in ("tokens", "kmers", "runs", "ranked", "least"))
    steps = df.withColumn(tokens, F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)))
    places = F.when(F.size(tokens) > 0, F.sequence(F.lit(0), F.greatest(F.size(tokens) - TOKENS_PER_KMER, F.lit(0))))
    steps = steps.withColumn(kmers, F.sort_array(F.transform(
        F.coalesce(places, F.array().cast("array<int>")),
        lambda i: _packed(F.xxhash64(*[F.get(tokens, i + j) for j in range(TOKENS_PER_KMER)]), i))))
    # Equal k-mers are neighbours now, in text order.  Where each run of them
    # starts gives the number of every occurrence.
    steps = steps.withColumn(runs, F.filter(
        F.transform(kmers, lambda kmer, at: F.when(
            (at == 0) | (_hash(F.get(kmers, at - 1)) != _hash(kmer)), at)), lambda at: at.isNotNull()))
    steps = steps.withColumn(ranked, F.sort_array(F.flatten(F.transform(runs, lambda start, r: F.transform(
        F.slice(kmers, start + 1, F.coalesce(F.get(runs, r + 1), F.size(kmers)) - start),
        lambda kmer, occurrence: _packed(F.xxhash64(_hash(kmer), occurrence), _place(kmer)))))))
    # Sorted by rank, a bucket's k-mers are neighbours and its minimal ones come first.
    steps = steps.withColumn(least, F.filter(
        ranked, lambda kmer, at: (at < 2) | (_bucket(F.get(ranked, at - 2)) != _bucket(kmer))))

    def code(kmer: Column, at: Column) -> Column:
        first = (at == 0) | (_bucket(F.get(least, at - 1)) != _bucket(kmer))
        after = F.get(least, at + 1)
        second = F.when(_bucket(after) == _bucket(kmer), _hash(after))
        pair = F.when(_place(after) < _place(kmer), F.xxhash64(second, _hash(kmer))).otherwise(
            F.xxhash64(_hash(kmer), second))
        number = F.shiftleft(_bucket(kmer), 12).bitwiseOR(F.shiftrightunsigned(pair, 52))
        return F.when(first, F.lower(F.lpad(F.hex(number), 5, "0")))

    steps = steps.withColumn(output, F.filter(F.transform(least, code), lambda c: c.isNotNull()))
    return steps.drop(tokens, kmers, runs, ranked, least)


def likeness(one: str, other: str) -> Column:
    """Share of the buckets in use, in either signature, that agree."""
    agree = F.size(F.array_intersect(one, other))
    # A bucket with differing codes counts once, not twice.
    buckets = F.size(F.array_union(*[F.transform(c, lambda code: F.substring(code, 1, 2)) for c in (one, other)]))
    return F.when(buckets > 0, agree / buckets).otherwise(1.0)


def _part(first: Column, last: Column, rows: Column) -> Column:
    """Start of the part that holds ``doc_id``, when the ids from ``first`` to
    ``last`` are cut to equal widths, about half a block of documents each."""
    width = F.floor((last - first) / F.ceil(rows * 2 / NEIGHBOURS)) + 1
    return F.col("doc_id") - F.pmod(F.col("doc_id") - first, width)


def in_neighbour_blocks(docs: DataFrame) -> DataFrame:
    """Add ``block``, and a ``copy`` of the document that follows each block.

    A block is a range of ids with at most ``NEIGHBOURS`` documents: crowded
    ranges are cut again between their own least and greatest id, so gaps and
    clusters of ids make no large block.  A block's last document is followed by the
    first of the next block, and the last of all by the first of all, so blocks can
    be put in order on their own.  Only the blocks' first ids are sorted together.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    # Documents without an id are not in order; their texts spread them.
    placed = docs.withColumn("block", F.coalesce(
        _part(F.lit(low or 0), F.lit(high or 0), F.lit(max(rows, 1))), F.xxhash64("text")))
    while True:
        ranges = staged(placed.groupBy("block").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("doc_id").alias("n")), "id-ranges")
        crowded = ranges.filter((F.col("n") > NEIGHBOURS) & (F.col("first_id") < F.col("last_id")))
        if crowded.isEmpty():
            break
        placed = placed.join(crowded, "block", "left").select(*docs.columns, F.coalesce(
            _part(F.col("first_id"), F.col("last_id"), F.col("n")), "block").alias("block"))
    heads = staged(ranges.filter("n > 0").select(F.col("first_id"), F.coalesce(
        F.lag("block").over(Window.orderBy("first_id")), F.max("block").over(Window.partitionBy())).alias("block")), "heads")
    copies = docs.join(heads, docs["doc_id"] == F.col("first_id")).drop("first_id")
    return placed.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of its neighbour.

    The edited text has its last quarter replaced by the beginning of the next
    document.  ``near_edited`` and ``near_next`` are the likeness, 0 to 1, of
    the document's fingerprint to the edited text's and the next document's.

    Documents with the same id follow each other by text.  One without an id is
    followed by an empty text.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = Window.partitionBy("block").orderBy("copy", "doc_id", "text")
    none = {"text": F.lit(""), "codes": F.array().cast("array<string>")}
    pairs = add_signature(in_neighbour_blocks(texts), "text", "codes").select("*", *[
        F.when(F.col("doc_id").isNull(), empty).otherwise(F.lead(c).over(follows)).alias(f"next_{c}")
        for c, empty in none.items()]).filter(~F.col("copy"))
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = pairs.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "codes", "next_codes",
        F.concat(F.substring("text", F.lit(1), n_chars - quarter),
                 F.substring("next_text", F.lit(1), quarter)).alias("edited"))
    return add_signature(edited, "edited", "edited_codes").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("codes", "").alias("fingerprint"), F.array_join("edited_codes", "").alias("edited_fingerprint"),
        likeness("codes", "edited_codes").alias("near_edited"), likeness("codes", "next_codes").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every stored document."""
    return fingerprint_documents(load_documents(spark, tables_dir))
