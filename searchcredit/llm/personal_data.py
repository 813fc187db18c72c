"""Finding and removing personal data, in DataFrame functions only.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words anywhere in
the same text may give such a value away even after it is gone. How strongly is measured
over the corpus: the pointwise mutual information of word and value, as a share of the
information that the value itself carries. At 1 the word occurs in texts with that value
only. Words above a threshold are generalised, and those that identify the value are removed.
Values that stand in exactly the same texts, like the addresses of a list that is sent round,
have the same words beside them and are measured as one group.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.llm.rows import row_key, whole
from searchcredit.sources.tables import read_table
from searchcredit.sources.workspace import materialize


class Kind(NamedTuple):
    """``pattern`` finds candidates; ``valid`` (SQL over ``value`` and its ``digits``) keeps the real ones.

    ``hint`` is in every text with a candidate and quick to look for.
    """

    name: str
    pattern: str
    valid: str
    hint: str


_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Every second digit from the right is doubled, and the digits of all are summed.
_LUHN = """aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum + element_at(
    if((length(digits) - i) % 2 = 1, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9)),
    cast(substring(digits, i, 1) as int) + 1)) % 10 = 0"""

# Possessive quantifiers, and starts only where a run of characters starts or the last match
# ended, find the same matches as plain ones in time linear in the text.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", rf"value rlike '^{_BYTE}([.]{_BYTE}){{3}}$'", "."),
    Kind("card", r"[0-9]++(?:[\x20-][0-9]++)*+", f"case when length(digits) between 14 and 19 then {_LUHN} else false end", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "length(digits) between 10 and 15", "+"),
)
TERM = "term"
ORDER = [k.name for k in KINDS] + [TERM]

#: Different texts that must hold both a word and a value before the word can disclose it.
SUPPORT = 3
#: Share of a value's information from which a word is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.999
WORD = r"[\p{L}\p{N}]++"


def _matches(text: Column, pattern: Column, described: Callable[[Column, Column], Column]) -> Column:
    """An array of what ``described`` makes of each match's ``value``, with the ``before`` since the last one, and its number."""
    each = F.arrays_zip(F.regexp_extract_all(text, pattern, 0).alias("value"), F.split(text, pattern, -1).alias("before"))
    return F.transform(F.filter(each, lambda m: m["value"].isNotNull()), described)


def _candidates(kind: Kind, text: Column) -> Column:
    """An array of a kind's matches, each with the number of characters since the last one."""
    # a card number has 14 digits, which rules out nearly all texts at once
    likely = text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}") if kind.name == "card" else text.contains(kind.hint)
    likely = likely & text.rlike("[0-9]") if kind.name == "ip" else likely
    described = lambda m, i: F.struct(F.lit(kind.name).alias("kind"), i.alias("i"), F.length(m["before"]).alias("gap"), m["value"].alias("value"))
    return F.when(likely, _matches(text, F.lit(kind.pattern), described))


def base_spans(docs: DataFrame) -> DataFrame:
    """``row_key``, ``kind``, ``start``, ``end`` and ``value`` of each value that a pattern finds, and how many ``rows`` have that key."""
    candidates = [_candidates(kind, docs["text"].cast("string")) for kind in KINDS]
    found = docs.select(row_key(docs).alias("row_key"), F.explode(F.flatten(F.array_compact(F.array(*candidates)))).alias("m"))
    # repeated rows have equal keys and matches
    found = found.select("row_key", "m.*").groupBy("row_key", "kind", "i", "gap", "value").agg(F.count("*").alias("rows"))
    found = materialize(found, "personal_candidates")
    so_far = Window.partitionBy("row_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = found.withColumns({"end": end, "digits": F.regexp_replace("value", "[^0-9]", "")}).withColumn("start", F.col("end") - F.length("value"))
    valid = F.expr("case kind " + " ".join(f"when '{k.name}' then {k.valid}" for k in KINDS) + " end")
    return placed.where(valid).select("row_key", "kind", "start", "end", "value", "rows")


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower))


def _texts_with(docs: DataFrame, base: DataFrame, entities: DataFrame) -> DataFrame:
    """Every different text that holds some of ``entities``.

    Columns: ``key`` (the text's hash), ``text``, ``groups`` (of its entities), ``values`` (all personal data in it)
    and ``copies`` (rows with this text).
    """
    marked = base.join(entities.select("entity", "group"), "entity", "left")
    rows = marked.groupBy("row_key").agg(F.collect_set("group").alias("groups"), F.collect_set("value").alias("values"), F.max("rows").alias("rows")).where(F.size("groups") > 0)
    # copies have the same words and values, so one of them is read for all
    one = rows.groupBy(F.col("row_key.text").alias("key")).agg(F.min("row_key").alias("row_key"), F.first("groups").alias("groups"), F.first("values").alias("values"), F.sum("rows").alias("copies"))
    texts = docs.select(row_key(docs).alias("row_key"), docs["text"].cast("string").alias("text"))
    return texts.join(one, "row_key").drop("row_key").dropDuplicates(["key"])


def paired_terms(docs: DataFrame, texts: DataFrame, entities: DataFrame, total: int) -> DataFrame:
    """``group``, ``with_entity``, ``term``, ``with_term`` and ``copies`` for each text that holds a word and values of a group.

    Words in too many rows to disclose the group's values are left out.
    """
    held = texts.select("key", F.explode("groups").alias("group")).join(entities.select("group", "with_entity").distinct(), "group")
    terms = docs.select(F.explode(_terms(docs["text"].cast("string"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    words = texts.select("key", "copies", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
    # even a word that stands with the value every time reaches GENERALISE only up to here
    most = F.pow("with_entity", F.lit(GENERALISE)) * total ** (1 - GENERALISE) * (1 + 1e-9)
    return words.join(held, "key").where(F.col("with_term") <= most).select("group", "with_entity", "term", "with_term", "copies")


def disclosing_terms(docs: DataFrame, texts: DataFrame, entities: DataFrame, total: int) -> DataFrame:
    """``group``, ``term`` and ``disclosure`` of words that reveal the values of a group by GENERALISE or more.

    Rows are counted for every word and group. Copies of a text count once towards SUPPORT.
    """
    pairs = paired_terms(docs, texts, entities, total).groupBy("group", "with_entity", "term", "with_term")
    counted = pairs.agg(F.sum("copies").alias("together"), F.count("*").alias("support")).where(F.col("support") >= SUPPORT)
    # log(p(t, e) / p(t) / p(e)) / -log p(e)
    shared = F.log(F.col("together") * F.lit(total) / F.col("with_term") / F.col("with_entity"))
    own = F.log(F.lit(total) / F.col("with_entity"))
    return counted.select("group", "term", (shared / own).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``key``, ``start``, ``end`` and ``label`` of every place outside personal data where a text has a word that discloses some of it."""
    label = F.when(F.col("disclosure") < REMOVE, F.when(F.col("term").rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")).otherwise("")
    # a word that discloses several values is generalised or removed once
    told = texts.select("key", F.explode("groups").alias("group")).join(terms, "group").groupBy("key", "term").agg(F.max("disclosure").alias("disclosure"))
    words = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("word"))
    labels = words.withColumn("term", F.lower("word")).join(told, ["key", "term"]).select("key", "word", label.alias("label"))
    # whole values are matched too, so that no word is found inside them
    values = F.transform("values", lambda v: F.concat(F.lit(r"\Q"), v, F.lit(r"\E")))
    either = F.array_join(F.concat(values, F.col("words")), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])"))
    found = texts.join(labels.groupBy("key").agg(F.collect_list("word").alias("words")), "key").select("key", "text", pattern.alias("pattern"))
    described = lambda m, i: F.struct(i.alias("i"), F.length(m["before"]).alias("gap"), m["value"].alias("word"))
    found = found.select("key", F.explode(_matches(F.col("text"), F.col("pattern"), described)).alias("m")).select("key", "m.*")
    so_far = Window.partitionBy("key").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("end", F.sum(F.col("gap") + F.length("word")).over(so_far)).withColumn("start", F.col("end") - F.length("word"))
    return placed.join(labels, ["key", "word"]).select("key", "start", "end", "label")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``spans`` of every text with personal data.

    ``spans`` is an array of ``start``, ``place`` (of the kind in ORDER), ``kind``, ``end``
    and ``label`` by start, then kind. Offsets count characters from 0; ``end`` is exclusive.
    ``label`` is what takes the span's place. Null texts have no spans.
    """
    entity = F.concat_ws(":", "kind", F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.regexp_replace("value", "[^0-9.]", "")))
    base = materialize(base_spans(docs).withColumn("entity", entity), "personal_data")
    total = docs.count()
    held = base.groupBy("entity", "row_key").agg(F.max("rows").alias("rows"))
    held = held.groupBy("entity", "row_key.text").agg(F.sum("rows").alias("rows"))
    # the same for values in exactly the same texts, in whatever order they come
    same_texts = F.xxhash64(*(F.bit_xor(F.xxhash64("text", F.lit(i))) for i in range(2)), F.count("*"))
    entities = held.groupBy("entity").agg(F.sum("rows").alias("with_entity"), F.count("*").alias("texts"), same_texts.alias("group"))
    # a value in fewer texts has no word with enough support, and one in every row carries no information
    entities = materialize(entities.where((F.col("texts") >= SUPPORT) & (F.col("with_entity") < total)).select("entity", "with_entity", "group"), "repeated_personal_data")
    texts = materialize(_texts_with(docs, base, entities), "texts_with_personal_data")
    terms = materialize(disclosing_terms(docs, texts, entities, total), "disclosing_terms")
    added = materialize(_term_spans(texts, terms), "disclosing_places")
    rows = base.select("row_key").distinct().withColumn("key", F.col("row_key.text"))
    added = rows.join(added, "key").select("row_key", F.lit(TERM).alias("kind"), "start", "end", "label")
    both = base.select("row_key", "kind", "start", "end", F.upper(F.concat(F.lit("["), "kind", F.lit("]"))).alias("label")).union(added)
    place = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind")).cast("int")
    return both.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "kind", "end", "label"))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what patterns find, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select(row_key(docs).alias("row_key"), "doc_id").join(personal_spans(docs), "row_key", "left")
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<start: bigint, place: int, kind: string, end: bigint, label: string>>)"))
    found = found.select("doc_id", spans.alias("spans"))
    is_kind = lambda name: lambda s: s["kind"] == name
    counts = [F.size(F.filter("spans", is_kind(k.name))).cast("long").alias(f"n_{k.name}") for k in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with labels in place of personal data; other columns and rows unchanged.

    Overlapping spans are replaced together, by the label of the first.
    """
    rows = docs.select(row_key(docs).alias("row_key"), whole(docs).alias("row"))
    found = rows.join(personal_spans(docs), "row_key", "left").withColumn("text", F.col("row.text").cast("string"))
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint, label: string>>), (a, s) ->
        if(size(a) > 0 and s.start < a[size(a) - 1].end,
           concat(slice(a, 1, size(a) - 1), array(named_struct('start', a[size(a) - 1].start, 'end', greatest(a[size(a) - 1].end, s.end), 'label', a[size(a) - 1].label))),
           concat(a, array(named_struct('start', s.start, 'end', s.end, 'label', s.label)))))""")
    pieces = F.expr("""array_join(transform(merged, (s, i) -> concat(
        substring(text, cast(if(i = 0, 0, merged[i - 1].end) + 1 as int), cast(s.start - if(i = 0, 0, merged[i - 1].end) as int)), s.label)), '')""")
    rest = F.expr("substring(text, cast(merged[size(merged) - 1].end + 1 as int))")
    found = found.withColumn("merged", merged).withColumn("clean", F.when(F.size("merged") > 0, F.concat(pieces, rest)).otherwise(F.col("text")))
    return found.select(*(F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
