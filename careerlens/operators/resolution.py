"""Person resolution: which profile records, under different ids or the
shared placeholder id, describe the same person.

Records are compared through shared job evidence rather than all against
all.  Each record has tokens (normalised last name, start date, normalised
title) for its dated, titled jobs.  A pair matches when the shared tokens cover
at least ``min_overlap`` of the smaller record's tokens and the first names
agree after normalisation (or one is a prefix of the other, to allow short
spellings).  Matches are closed transitively with connected components.

Common tokens seldom have to meet in pairs.  Records with the same tokens and
first name match by definition, so one of them stands for all.  The smaller record of
a match shares at least one of its rarest tokens, so only those are looked up
among the other records; no match is lost.  Most tokens belong to one record
alone and only count for its size, so they are dropped after a single shuffle.

Exact copies of a record collapse to one record key (a digest of the whole
record), so they resolve together without pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.text import normalize_title
from careerlens.operators.graph import connected_components
from careerlens.session import ensure_checkpoint_dir


def _name(c: Column) -> Column:
    return F.lower(F.trim(c))


def record_keys(profiles: DataFrame) -> DataFrame:
    """Records with a content digest ``rec`` (identical records share it)."""
    digest = F.sha2(F.to_json(F.struct("id", "profile")), 256)
    return profiles.filter(F.col("profile").isNotNull()).select(digest.alias("rec"), "id", "profile")


def record_tokens(records: DataFrame) -> DataFrame:
    """(rec, n, token) for every dated, titled job of each record, which has ``n``
    different tokens.  Copies of a record repeat its rows."""
    last = _name(F.col("profile.lastName"))
    dated = F.filter("profile.jobHistory", lambda j: j["fromDate"].isNotNull() & j["title"].isNotNull())
    tokens = F.array_distinct(F.transform(dated, lambda j: F.md5(
        F.concat_ws("\u0001", last, j["fromDate"].cast("string"), normalize_title(j["title"])))))
    return records.filter(last.isNotNull()).select("rec", tokens.alias("tokens")).select(
        "rec", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))


def record_names(records: DataFrame) -> DataFrame:
    """(rec, id, firstName, lastName), one row per distinct record.  Only
    these small columns are deduplicated, never the job histories."""
    return records.select(
        "rec", "id", F.col("profile.firstName").alias("firstName"), F.col("profile.lastName").alias("lastName")
    ).dropDuplicates(["rec"])


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens that two or more records have, each once for a record."""
    token = Window.partitionBy("token")
    return tokens.select("*", F.min("rec").over(token).alias("least"), F.max("rec").over(token).alias("most")).filter(
        "least <> most").select("rec", "n", "token").distinct()


def token_sets(shared: DataFrame, names: DataFrame) -> DataFrame:
    """(rec, n, first, tokens, alike): each record's shared tokens, rarest first.

    Records without a first name are left out, as a missing name says nothing.
    ``alike`` is the least record with the same tokens and first name.
    """
    often = shared.groupBy("token").agg(F.count(F.lit(1)).alias("often"))
    sets = shared.join(often, "token").groupBy("rec", "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("often", "token"))), lambda t: t["token"]).alias("tokens"))
    keyed = sets.join(names, "rec").withColumn(
        # A token of its own makes a record unlike all others.
        "content", F.when(F.size("tokens") == F.col("n"), F.unhex(F.sha2(F.to_json(F.struct("first", "tokens")), 256)))
        .otherwise(F.col("rec")))
    least = keyed.groupBy("content").agg(F.min("rec").alias("alike"))
    return keyed.join(least, "content").select("rec", "n", "first", "tokens", "alike")


def match_pairs(tokens: DataFrame, names: DataFrame, min_overlap: float = 0.5, min_shared: int = 2) -> DataFrame:
    """Record pairs (rec_a < rec_b) that link all records of one person.

    Records alike in tokens and first name are linked to the least of them,
    which alone is compared with others.
    """
    ensure_checkpoint_dir(tokens.sparkSession)
    # Digests take half the room as bytes, in the same order.
    compact = tokens.filter(F.col("n") >= min_shared).select(F.unhex("rec").alias("rec"), "n", F.unhex("token").alias("token"))
    named = names.select(F.unhex("rec").alias("rec"), _name(F.col("firstName")).alias("first")).filter(F.col("first") != "")
    sets = token_sets(shared_tokens(compact).checkpoint(), named).filter(F.size("tokens") >= min_shared).checkpoint()
    copies = sets.filter(F.col("rec") != F.col("alike")).select(F.col("alike").alias("rec_a"), F.col("rec").alias("rec_b"))
    single = sets.filter(F.col("rec") == F.col("alike")).select("rec", "first", "tokens", "n")
    # One shared job may be chance.
    needed = F.greatest(F.lit(min_shared), F.ceil(F.lit(min_overlap) * F.col("n"))).cast("int")
    rarest = single.select("rec", "n", F.explode(F.slice(
        "tokens", F.lit(1), F.greatest(F.size("tokens") - needed + 1, F.lit(0)))).alias("token"))
    held = single.select("rec", "n", F.explode("tokens").alias("token"))
    near = rarest.alias("a").join(held.alias("b"), "token").filter(
        (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.rec") != F.col("b.rec")))
    ).select(F.least("a.rec", "b.rec").alias("rec_a"), F.greatest("a.rec", "b.rec").alias("rec_b")).distinct()
    one, other = (single.select(*[F.col(c).alias(f"{c}_{side}") for c in single.columns]) for side in "ab")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    names_agree = F.col("first_a").startswith(F.col("first_b")) | F.col("first_b").startswith(F.col("first_a"))
    matched = near.join(one, "rec_a").join(other, "rec_b").filter(
        names_agree & (shared >= min_shared) & (shared >= F.lit(min_overlap) * F.least("n_a", "n_b")))
    return matched.select("rec_a", "rec_b").unionByName(copies).select(*[F.lower(F.hex(c)).alias(c) for c in ("rec_a", "rec_b")])


def resolve_people(profiles: DataFrame) -> DataFrame:
    """One row per distinct record: its id and names, the resolved person
    key (the least record key of its group) and the group's size in
    distinct records and distinct ids."""
    records = record_keys(profiles)
    names = record_names(records)
    pairs = match_pairs(record_tokens(records), names)
    comps = connected_components(pairs.select(F.col("rec_a").alias("src"), F.col("rec_b").alias("dst")))
    linked = comps.select(F.col("node").alias("rec"), F.col("component").alias("person"))
    group = linked.join(names.select("rec", "id"), "rec").groupBy("person").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("id").alias("n_ids"))
    # Most records match no other and need no group.
    return names.join(linked.join(group, "person"), "rec", "left").select(
        "rec", "id", "firstName", "lastName", F.coalesce("person", "rec").alias("person"),
        F.coalesce("n_records", F.lit(1).cast("long")).alias("n_records"),
        F.coalesce("n_ids", F.col("id").isNotNull().cast("long")).alias("n_ids"))
