"""Personal data in documents: find it and redact it.

Strict patterns with checks (Luhn digits, number ranges, digit counts) find
e-mail addresses, IP addresses, card and phone numbers.  Beside them, loose
generators propose every span that might be private, overlaps included, such
as phone numbers without a country code or long keys.  Boosted trees, one
set per kind, learn from the strict finds how each kind looks and stands in a
text, and add the proposals that reach a threshold chosen on held-out rows.
Proposals that look private but that no strict pattern confirms are no
counter-examples: the trees are to judge them, not to learn to reject them.
Strict finds always stay, and so do values assigned to a secret's name.

The classifier is fitted on at most ``sample_rows`` proposals, picked by hash
from the whole corpus with room for each kind, and on made-up examples of every
kind, so that a small table redacts what a large one does.  Everything else covers every
text whole.  A null or empty text has no spans.  Positions are code points,
ends exclusive.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm.boosting import BoostedTrees
from careerlens.llm.tables import load_documents, unused_name

KINDS = ("email", "ip", "card", "phone", "secret")
#: What may stand before an address's ``@``, and the pattern from there on.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match starts where a run of digits does, so that long runs are read once.
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Signs of a mail address, and the pattern for texts that have one.  Mailboxes
#: have up to 64 characters and host names up to 255.
AT_SIGNS = ("@", "(at)", "[at]")
LOOSE_MAIL = re.compile(r"[^\s@<>\"']{1,64} ?(?:@|\(at\)|\[at\]) ?[^\s@<>\"']{0,254}[A-Za-z0-9]")
WRITTEN_AT = re.compile(r" ?(?:\(at\)|\[at\]|@) ?")
#: A phone number in groups, with or without a country code, and a date, which is none.
GROUPED_PHONE = re.compile(r"\+?\(?[0-9]{1,5}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,5}\)?){2,5}")
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[\x20.-]+")
GROUPED_DATE = re.compile(r"(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9]).*")
LOOSE = (
    re.compile(r"[(+]{0,3}[0-9](?:[\x20()./-]{0,2}[0-9]){5,}"),
    re.compile(r"[A-Za-z0-9_+/=-]{16,}"),
    re.compile(r"(?<==)[A-Za-z0-9_+/-]{16,}=*"),  # without the name in name=value
)
#: A value that a text assigns to a name such as these is a secret.
SECRET_NAME = re.compile(r"(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?$", re.I)
CUES = ("mail", "call", "tel", "phone", "card", "ip", "server", "key", "token")
#: Hashes of features are below this number.
HASHES = 1 << 60
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@``: a search from
    the left would read a long text without spaces once per character."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Checked finds by kind, then start; leftmost and non-overlapping per kind."""
    needs = {"ip": ".", "card": "", "phone": "+"}
    return [("email", *span) for span in mail_addresses(text)] + [
        (kind, m.start(), m.end()) for kind, pattern in NUMBERS.items() if needs[kind] in text
        for m in pattern.finditer(text) if _valid(kind, m.group())]


def propose_spans(text: str) -> list[tuple[int, int]]:
    """Loose candidates, overlaps included."""
    patterns = (LOOSE_MAIL, *LOOSE) if any(sign in text for sign in AT_SIGNS) else LOOSE
    found = [m.span() for pattern in patterns for m in pattern.finditer(text)]
    # A long word without a digit is a word.
    return [(a, b) for a, b in found if any(map(str.isdigit, text[a:b])) or any(s in text[a:b] for s in AT_SIGNS)]


def describe_span(text: str, start: int, end: int) -> list[float]:
    """Format and context features of a span."""
    span, before, after = text[start:end], text[max(0, start - 24): start], text[end: end + 1]
    if "at" in span:
        span = WRITTEN_AT.sub("@", span)  # an address is one however its sign is written
    digits = re.sub(r"[^0-9]", "", span)
    groups = re.findall(r"[0-9]+", span)
    letters = sum(map(str.isalpha, span))
    lower = before.lower()
    return [
        len(span), len(digits), letters, len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        max((int(g[:9]) for g in groups), default=0), span.count("."), span.count("-") + span.count(" "),
        span.count("("), span.count("@"), len(set(span)), sum(map(str.isupper, span)),
        float(len(digits) >= 12 and passes_luhn(digits)),
        float(before[-1:].isalnum()), float(after.isalnum()), float(before[-1:] in ("\"", "'", "=", ":")),
        *(float(cue in lower) for cue in CUES),
    ]


def _is_named_secret(text: str, start: int) -> bool:
    return SECRET_NAME.search(text[max(0, start - 40): start]) is not None


def looks_private(found: str) -> bool:
    """Whether a proposal that no strict pattern confirms may be private all the same."""
    if any(sign in found for sign in AT_SIGNS):
        return MAIL_HOST.search(WRITTEN_AT.sub("@", found)) is not None
    return (8 <= sum(map(str.isdigit, found)) <= 15 and GROUPED_PHONE.fullmatch(found) is not None
            and GROUPED_DATE.fullmatch(found) is None)


def teaching_spans(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Examples that a text gives: spans of a known kind, and of none (``""``)."""
    strict = {(a, b): kind for kind, a, b in strict_spans(text)}
    for (start, end), kind in strict.items():
        yield kind, (start, end)
        code = COUNTRY_CODE.match(text, start) if kind == "phone" else None
        if code and looks_private(text[code.end(): end]):
            yield kind, (code.end(), end)  # a phone number is one without its country code too
    # What overlaps a strict find is never judged.
    for span in {*spans_apart(propose_spans(text), [*strict])}:
        if _is_named_secret(text, span[0]):
            yield "secret", span
        elif not looks_private(text[slice(*span)]):
            yield "", span


def made_up_texts(n: int = 150) -> Iterator[str]:
    """Short texts with invented data of every kind, and with ordinary numbers."""
    pick = random.Random(1)

    def digits(*groups: int, between: str = " ") -> str:
        return between.join("".join(pick.choices(string.digits, k=k)) for k in groups)

    def key(size: int) -> str:
        return "".join(pick.choices(string.hexdigits, k=size))

    for i in range(n):
        word, between = "".join(pick.choices(string.ascii_lowercase, k=pick.randint(3, 9))), pick.choice(" -")
        card = digits(4, 4, 4, 3, between=between)
        card += next(d for d in string.digits if passes_luhn(re.sub("[^0-9]", "", card + d)))
        lead = pick.choice(["", f"{word} ", pick.choice(CUES) + " ", pick.choice(CUES) + ": "])
        yield f"{lead}{word}{pick.choice(['', '.a', '_'])}{digits(i % 3)}@{pick.choice(['', 'mail.'])}{word[::-1]}.example"
        yield f"{lead}{'.'.join(str(pick.randrange(256)) for _ in range(4))} {word}"
        yield f"{lead}{card} {word}"
        yield f"{lead}+{digits(pick.randint(1, 3), 3, 3, 4, between=between)} {word}"
        yield f"{lead}+{digits(pick.randint(1, 3))} ({digits(3)}) {digits(pick.randint(3, 4), 4, between=between)} {word}"
        yield f"{word} {pick.choice(AT_SIGNS)} {word[::-1]}, {lead}@{word}"
        yield f"token = '{key(pick.randint(20, 48))}'"
        yield f"{word} {pick.randint(10 ** 5, 10 ** pick.randint(6, 18))} {word} {key(pick.randint(20, 40))}"
        yield f"{word} {digits(4, 2, 2, between='-')} {word} {digits(2, 2, 4, between='/')} {digits(2, 3, 3, between=',')}"


def made_up_examples() -> list[tuple[str, float, list[float]]]:
    """Kind, place and features of the spans in the made-up texts."""
    rows = [(kind, describe_span(text, *span)) for text in made_up_texts() for kind, span in teaching_spans(text)]
    return [(kind, i / len(rows), features) for i, (kind, features) in enumerate(rows)]


def spans_apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``taken``."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    starts.append(1 << 62)
    return [(a, b) for a, b in spans if b <= starts[bisect_right(ends, a)]]


def named_secrets(text: str, spans: list[tuple[int, int]], base: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that the text assigns to a secret's name.

    A key stays whole where some of its digits are a base span too; what lies
    inside a base span is left to that.
    """
    named = [span for span in spans if _is_named_secret(text, span[0])]
    if not named or not base:
        return named
    apart, base = {*spans_apart(named, base)}, sorted(base)
    starts, reach = [start for start, _ in base], [0, *accumulate((end for _, end in base), max)]
    return [(a, b) for a, b in named
            if (a, b) in apart or "@" not in text[a:b] and reach[bisect_right(starts, a)] < b]


@dataclass
class SpanModel:
    """Trees and threshold per kind."""

    kinds: dict[str, tuple[BoostedTrees, float]]

    def add_spans(self, text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Named secrets, and the proposals that reach a kind's threshold and
        touch neither these nor a base span."""
        proposed, taken = propose_spans(text), [(s, e) for _, s, e in base]
        secrets = named_secrets(text, proposed, taken)
        found = [(*span, "secret") for span in secrets]
        free = spans_apart(proposed, taken + secrets) if self.kinds else []
        if free:
            rows = np.array([describe_span(text, a, b) for a, b in free], dtype=float)
            margin = {k: trees.probability(rows) - least for k, (trees, least) in self.kinds.items()}
            names, margins = list(margin), np.stack(list(margin.values()))
            best = margins.argmax(axis=0)
            found += [(*free[i], names[k]) for i, k in enumerate(best) if margins[k, i] >= 0]
        found.sort(key=lambda s: (s[0], -s[1]))
        kept: list[tuple[str, int, int]] = []
        for start, end, kind in found:  # a span inside another says nothing new
            if not kept or end > kept[-1][2]:
                kept.append((kind, start, end))
        return kept


def fit_span_model(docs: DataFrame, sample_rows: int = 20_000, least_precision: float = 0.98) -> SpanModel:
    """Learn each kind's looks from the strict finds.

    Two thirds of at most ``sample_rows`` proposals, and of the made-up examples,
    fit the trees; the rest set per kind the lowest threshold with
    ``least_precision``.  Every kind has examples, so none is switched off in a
    small or empty table.

    Proposals with equal features count once.  Each kind has buckets of its
    own, which keep the row with the smallest hash, so neither copies nor a
    frequent kind crowd out others.
    """
    buckets = {"": max(1, sample_rows // 2)} | {kind: max(1, sample_rows // 10) for kind in KINDS}

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[tuple[str, int], tuple[float, list[float]]] = {}
        for docs in batches:
            for text in docs["text"]:
                for kind, span in teaching_spans(text or ""):
                    features = describe_span(text, *span)
                    # Numbers hash alike in every process.
                    place, bucket = divmod(hash(tuple(features)) % HASHES, buckets[kind])
                    row = (place * buckets[kind] / HASHES, features)
                    first[kind, bucket] = min(first.get((kind, bucket), row), row)
        yield pd.DataFrame([(*key, *row) for key, row in first.items()], columns=["kind", "bucket", "place", "features"])

    first = docs.select("text").mapInPandas(
        examples, "kind string, bucket long, place double, features array<double>").groupBy("kind", "bucket").agg(
        F.min(F.struct("place", "features")).alias("first"))
    found = [tuple(r) for r in first.select("kind", "first.*").collect()]
    # How many different rows each one stands for: the more a bucket saw, the nearer to 0 is its first place.
    stand_for = {}
    for kind, n in buckets.items():
        places = [place for k, place, _ in found if k == kind]
        stand_for[kind] = n / (sum(places) + n - len(places))
    sample = sorted([(*row, stand_for[row[0]]) for row in found] + [(*row, 1.0) for row in made_up_examples()])
    rows, kinds = np.array([features for _, _, features, _ in sample]), np.array([kind for kind, *_ in sample])
    stands_for = np.array([weight for *_, weight in sample])
    held_out = np.arange(len(rows)) % 3 == 0
    fitted = {}
    for kind in KINDS:
        labels = (kinds == kind).astype(float)
        trees = BoostedTrees().fit(rows[~held_out], labels[~held_out])
        chance, truth = trees.probability(rows[held_out]), labels[held_out]
        order = np.argsort(-chance, kind="stable")
        weight = stands_for[held_out][order]
        precision = (truth[order] * weight).cumsum() / weight.cumsum()
        enough = np.flatnonzero(precision >= least_precision)
        if len(enough):
            fitted[kind] = (trees, max(0.5, float(chance[order][enough[-1]])))
    return SpanModel(fitted)


def add_private_spans(docs: DataFrame, model: SpanModel, output: str = "spans") -> DataFrame:
    """Add column ``output``: spans with ``kind``, ``start``, ``end`` and
    ``base`` (found by a strict pattern), by kind, then start."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                base = strict_spans(text or "")
                spans = [(*s, True) for s in base] + [(*s, False) for s in shared.value.add_spans(text or "", base)]
                out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))
            yield pd.Series(out, dtype=object)

    return docs.withColumn(output, find("text"))


def redact_text(text: str, model: SpanModel) -> str | None:
    """The text with its private spans replaced, or None if it has none."""
    base = strict_spans(text)
    parts, at = [], 0
    for kind, start, end in sorted(base + model.add_spans(text, base), key=lambda s: (s[1], -s[2], KINDS.index(s[0]))):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else None


def redact_documents(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each private span of ``text`` by its kind, as in ``<EMAIL>``.

    Overlapping spans become one, named after the first.  All columns are
    kept; ``n_chars``, where present, follows the new text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit_span_model(docs))
    clean = unused_name(docs, "clean")

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact_text(text, shared.value) if text else None for text in texts], dtype=object)

    # Null where nothing changes, so that unchanged texts aren't sent back.
    cleaned = docs.withColumn(clean, redact("text")).withColumn("text", F.coalesce(clean, "text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(clean).isNotNull(), F.length(clean)).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of private data in every stored document."""
    docs = load_documents(spark, tables_dir).select("doc_id", "text")
    found = add_private_spans(docs, fit_span_model(docs))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", *NUMBERS)), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
