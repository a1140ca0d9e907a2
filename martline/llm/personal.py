"""Find personal data, and the words that give it away, in whole texts.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Counts over the corpus then tell how much a word reveals about one of these:
with N documents, a word that stands in n_t of them, and in n_et of the n_e that hold the
entity, tells log(N n_et / (n_e n_t)) of the log(N / n_e) that the entity itself would tell.
Words above a share of that are masked wherever they stand in a document with the entity.
Together in a single text is no evidence of a link, though, or every rare word of that text would be masked. There, a word
only counts if it is a name by its looks: beside the entity and capitalised within a sentence, or
part of the e-mail address.
Entities are only kept as hashes.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import bounded_batches, written
from martline.operators.relational import bounded_broadcast

KINDS = ["email", "ip", "card", "phone", "term"]
#: Characters around an entity in which a word may be a name that belongs to it.
REACH = 40
#: Share of an entity's information that a word may reveal.
MAX_DISCLOSURE = 0.8
#: Rows that are sent to every executor; more of them join by shuffle.
MAX_BROADCAST_ROWS = 200_000
#: The same for documents with all their revealing words.
MAX_BROADCAST_DOCS = 50_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always begins where a run of digits does; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{4,}")
_BETWEEN = r"[^\p{L}\p{Nl}\p{No}]+"  # what separates such words, as Java writes it

_SPAN = "struct<kind: int, start: int, end: int>"
_ARROW_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = f"struct<spans: array<{_SPAN}>, entities: array<bigint>, names: array<string>>"


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(done, at + 1))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data by place; kinds are indices of KINDS, ends exclusive."""
    spans = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((3, *match.span()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _entities(text: str, spans: list[tuple[int, int, int]]) -> list[int]:
    """The hash of each different entity."""
    return sorted({_hash(f"{kind}:{text[a:b].lower() if kind < 2 else _digits(text[a:b])}") for kind, a, b in spans})


def names_beside(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    """Words next to an entity that look like a name, in lower case."""
    found = set()
    for kind, a, b in spans:
        for begin, end in ((max(0, a - REACH), a), (b, b + REACH)):
            for match in _TERM.finditer(text, begin, end):
                word, before = match[0], text[: match.start()][-3:].rstrip(" ")
                within = before and before[-1] not in ".!?:\n"
                if word[0].isupper() and within or kind == 0 and word.lower() in text[a:b].lower():
                    found.add(word.lower())
    return sorted(found)


def places_of(text: str, terms: list[str]) -> list[tuple[int, int, int]]:
    """A span for every occurrence of the lower-case terms outside personal data."""
    wanted, taken = set(terms), find_spans(text)
    out, k = [], 0
    for match in _TERM.finditer(text):
        if match[0].lower() in wanted:
            while k < len(taken) and taken[k][2] <= match.start():
                k += 1
            if k == len(taken) or taken[k][1] >= match.end():
                out.append((KINDS.index("term"), *match.span()))
    return out


def _span_rows(spans: list[tuple[int, int, int]]) -> list[dict]:
    return [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]


def find_personal(text: Column) -> Column:
    """Struct column: spans of personal data in each whole text, the hashes of their entities, and names beside them."""

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py() or ""
            spans = find_spans(text)
            out.append({"spans": _span_rows(spans), "entities": _entities(text, spans), "names": names_beside(text, spans)})
        return pa.array(out, pa.struct([("spans", pa.list_(_ARROW_SPAN)), ("entities", pa.list_(pa.int64())), ("names", pa.list_(pa.string()))]))

    return F.arrow_udf(find, _FOUND).asNondeterministic()(text)


def found_in(documents: DataFrame) -> DataFrame:
    """One written row per document row: its key (doc_id and a hash of the text), spans, entities and names."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), find_personal(text).alias("found"))
    return written(rows.select("doc_id", "text_hash", "found.spans", "found.entities", "found.names"), "personal-data")


def revealing_spans(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Spans of all words that reveal an entity of their document, by doc_id and text hash."""
    key = ["doc_id", "text_hash"]
    total = max(2, found.count())
    held = found.select(*key, "names", F.explode("entities").alias("entity")).distinct()
    sizes = held.groupBy("entity").agg(F.count("*").alias("n_e")).where(F.col("n_e") < total)
    # No word in more documents than this can reveal the entity, even if it stands in all that hold it.
    limit = F.col("n_e") * F.pow(total / F.col("n_e"), F.lit(1 - MAX_DISCLOSURE)) + 1e-6
    held = written(held.join(sizes, "entity").withColumn("limit", limit), "personal-entities")
    highest = held.agg(F.max("limit")).first()[0] or 0.0
    holders = held.groupBy(*key).agg(F.max("limit").alias("most"), F.first("names").alias("names"))

    words = F.explode(F.array_distinct(F.filter(F.split(F.lower("text"), _BETWEEN), lambda w: F.length(w) >= 4))).alias("term")
    spread = written(documents.select(words).groupBy("term").agg(F.count("*").alias("n_t")), "word-counts")
    common = bounded_broadcast(spread.where(F.col("n_t") > highest).select("term"), MAX_BROADCAST_ROWS)
    keyed = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    own = keyed.join(bounded_broadcast(holders, MAX_BROADCAST_ROWS), key).select(*key, "most", "names", words).join(common, "term", "left_anti")
    own = own.join(spread, "term").where("n_t <= most").select(*key, "term", "n_t", F.array_contains("names", F.col("term")).alias("named")).distinct()
    pairs = written(own.join(held, key).where("n_t <= limit").select(*key, "entity", "term", "n_t", "n_e", "named"), "personal-terms")

    told = F.log(total * F.count("*") / (F.first("n_e") * F.first("n_t"))) / F.log(total / F.first("n_e"))
    several = F.min("text_hash") != F.max("text_hash")  # copies of one text are one
    revealing = pairs.groupBy("entity", "term").agg(told.alias("told"), (several | F.max("named")).alias("evident"))
    revealing = revealing.where((F.col("told") >= MAX_DISCLOSURE - 1e-9) & F.col("evident"))
    terms = pairs.join(revealing, ["entity", "term"], "left_semi").groupBy(*key).agg(F.collect_set("term").alias("terms"))
    terms = bounded_broadcast(written(terms, "personal-revealing"), MAX_BROADCAST_DOCS)

    def find(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array([_span_rows(places_of(t.as_py(), w.as_py())) for t, w in zip(texts, terms, strict=True)], pa.list_(_ARROW_SPAN))

    more = F.arrow_udf(find, f"array<{_SPAN}>").asNondeterministic()("text", "terms").alias("more")
    return keyed.join(terms, key).select(*key, more).dropDuplicates(key)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start and kind, comma-joined."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document, for audits and redaction."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = found_in(documents)
    more = written(revealing_spans(found, documents), "personal-spans")
    rows = found.join(bounded_broadcast(more, MAX_BROADCAST_DOCS), ["doc_id", "text_hash"], "left")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    every = F.concat("spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))
    return rows.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:4]],
        F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
    )


def mask(text: str | None, more: list[dict] | None) -> str | None:
    """The text with a label in place of each span; a revealing word becomes a general one."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text) + [(s["kind"], s["start"], s["end"]) for s in more or []], key=lambda s: (s[1], s[0])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with personal data and revealing words masked in ``text``; ``n_chars`` follows."""
    bounded_batches(spark)
    key, found = ["doc_id", "text_hash"], found_in(docs)
    more = written(revealing_spans(found, docs), "personal-spans")
    # Most texts hold no personal data, and need not pass through Python again.
    held = found.where(F.size("spans") > 0).select(*key).distinct().join(more, key, "left").select(F.struct(*key).alias("held"), "more")
    hidden = F.arrow_udf(
        lambda texts, spans: pa.array([mask(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)], pa.string()), "string"
    ).asNondeterministic()
    # As one column, the rows may have columns of any name.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    # Null-safe: a document without an id has its personal data masked too.
    same = F.col("doc_id").eqNullSafe(F.col("held.doc_id")) & (F.col("text_hash") == F.col("held.text_hash"))
    rows = rows.join(bounded_broadcast(written(held, "personal-documents"), MAX_BROADCAST_DOCS), same, "left")
    masked = hidden(F.when(F.col("held").isNotNull(), F.col("row.text")), "more")
    rows = rows.withColumn("masked", F.coalesce(masked, "row.text"))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return rows.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
