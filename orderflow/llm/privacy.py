"""Removal of personal data, and of words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked. A text can still reveal a person when such a value is gone,
through a name or nickname that appears nowhere but beside it. So the corpus is
asked how much each word near a value tells about it: the share of the word's
documents in which it accompanies that value, and the information gained over
meeting the value by chance. Words beyond the disclosure bounds are generalised
to a placeholder, and those that all but name the value are removed.

All steps are Spark expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read, saved
from orderflow.llm.text import bound

# Possessive repeats never backtrack, so long runs of matching characters cost linear time.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text can hold no such value.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IN_WORD = r"[\p{L}\p{N}'_-]"
TERM = rf"\p{{L}}{IN_WORD}{{2,}}+"
SPANS = "array<struct<start:int,end:int,value:string,context:string>>"
NO_SPANS = lambda: F.array().cast(SPANS)


@dataclass(frozen=True)
class Disclosure:
    """When a word reveals a value.

    It must stand within ``reach`` characters of the value in at least ``generalise`` of
    all documents with the word, and give ``bits`` of information about the value. From
    ``remove`` on it is removed. Few documents are weak evidence: the share is drawn
    towards a half by one document, and n documents give n / (n + 1) of the information.
    """

    reach: int = 60
    generalise: float = 0.5
    remove: float = 0.9
    bits: float = 4.0


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, reach: int = 0) -> Column:
    """Non-overlapping matches from the left: ``start`` and ``end`` in code points, ``value``, and the ``context``
    of up to ``reach`` characters on each side, without words cut there. A text splits into the pieces between its matches, so their
    lengths give the positions."""
    def locate(found: Column, pieces: Column) -> Column:
        def place(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(found, i))
            # One character more tells whether the outermost word is whole.
            before, after = F.right(F.get(pieces, i), F.lit(reach + 1)), F.left(F.get(pieces, i + 1), F.lit(reach + 1))
            whole = lambda part, cut: F.when(F.length(part) > reach, F.regexp_replace(part, cut, "")).otherwise(part)
            context = F.concat(whole(before, rf"^{IN_WORD}++"), F.lit(" "), whole(after, rf"(?<!{IN_WORD}){IN_WORD}++$"))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"),
                            (context if reach else F.lit("")).alias("context"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        begin = F.struct(F.lit(0).alias("at"), NO_SPANS().alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, place)["spans"]

    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bound(F.split(text, pattern, -1), lambda pieces: locate(found, pieces))
    ).otherwise(NO_SPANS()))


def personal_data(text: Column, reach: int = 0) -> Column:
    """Struct with the checked matches of each kind in a text; no matches for NULL."""
    text = F.coalesce(text, F.lit(""))

    def checked(kind: str) -> Column:
        found = F.when(F.contains(text, F.lit(HINTS[kind])), matches(text, F.lit(PATTERNS[kind]), reach)).otherwise(NO_SPANS())
        return F.filter(found, lambda s: _valid(kind, s["value"]))

    return F.struct(*(checked(kind).alias(kind) for kind in PATTERNS))


def _mentions(kind: str) -> Column:
    """The value and surroundings of each match of one kind."""
    return F.transform(kind, lambda s: F.struct(F.concat(F.lit(f"{kind}:"), F.lower(s["value"])).alias("entity"), s["context"].alias("context")))


def revealing_terms(docs: DataFrame, found: DataFrame, how: Disclosure) -> DataFrame:
    """``doc_id`` and ``pattern``, ``strong``: regular expressions for the words to generalise or remove in it.

    ``found`` has the matches of each document. Common words drop out by their number
    of uses, before any join with documents. Documents without revealing words have no row.
    """
    words = lambda text: F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    values = F.flatten(F.array(*map(_mentions, PATTERNS)))
    # No word has a blank, so the first one ends the word.
    pairs = F.flatten(F.transform(values, lambda m: F.transform(words(m["context"]), lambda w: F.concat(w, F.lit(" "), m["entity"]))))
    near = saved(found.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("together"))
                 .select(F.substring_index("pair", " ", 1).alias("term"), F.expr("substring(pair, instr(pair, ' ') + 1)").alias("entity"),
                         "together"), "nearby-terms")
    entities = (found.select(F.explode(F.array_distinct(F.transform(values, lambda m: m["entity"]))).alias("entity"))
                .groupBy("entity").agg(F.count(F.lit(1)).alias("documents")))
    share = lambda together: (F.col(together) + 0.5) / (F.col("uses") + 1)
    uses = docs.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    rare = saved(near.groupBy("term").agg(F.max("together").alias("most")).join(uses, "term")
                 .filter(share("most") >= how.generalise).select("term", "uses"), "rare-terms")
    information = F.log2(F.col("together") * docs.count() / (F.col("uses") * F.col("documents")))
    disclosing = saved(near.join(rare, "term").join(entities, "entity").withColumn("share", share("together"))
                       .filter((F.col("share") >= how.generalise) & (
                           information * F.col("together") / (F.col("together") + 1) >= how.bits))
                       .groupBy("term").agg(F.max("share").alias("share")), "disclosing-terms")
    places = docs.select("doc_id", F.explode(words(F.col("text"))).alias("term"))
    one_of = lambda terms: F.when(F.size(terms) > 0, F.concat(
        F.lit(f"(?<!{IN_WORD})(?:"), F.array_join(F.array_sort(terms), "|"), F.lit(f")(?!{IN_WORD})")))
    strong = F.col("share") >= how.remove
    return saved(places.join(disclosing, "term").groupBy("doc_id").agg(
        one_of(F.collect_set(F.when(~strong, F.col("term")))).alias("weak"),
        one_of(F.collect_set(F.when(strong, F.col("term")))).alias("strong")), "revealing-terms")


def _packed(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``doc_id``, ``text`` and ``others`` with all other columns, so their names can't clash; and how to get ``docs`` back."""
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names))).alias("others"))
    return packed, [F.col(c) if c not in names else F.col("others")[f"c{names.index(c)}"].alias(c) for c in docs.columns]


def sanitised_spans(docs: DataFrame, how: Disclosure = Disclosure()) -> DataFrame:
    """Each row of ``docs`` (all columns) with ``private``: the spans to sanitise per kind.

    Kinds are those of ``PATTERNS``, and ``generalised`` and ``removed`` words. NULL and
    empty texts have no spans. Rows alike in ``doc_id`` share their revealing words, and
    rows without one have none. A column named ``private`` is replaced.
    """
    docs, columns = _packed(docs.drop("private"))
    found = saved(docs.select("doc_id", personal_data(F.col("text"), how.reach).alias("found")).select("doc_id", "found.*")
                  .filter(F.size(F.flatten(F.array(*PATTERNS))) > 0), "personal-data")
    terms = revealing_terms(docs, found, how).select(F.col("doc_id").alias("revealed id"), F.struct("weak", "strong").alias("revealed"))
    words = lambda pattern: F.when(pattern.isNotNull(), matches(F.col("text"), pattern)).otherwise(NO_SPANS())
    return docs.join(terms, F.col("doc_id") == F.col("revealed id"), "left").withColumn("base", personal_data(F.col("text"))).select(
        *columns, F.struct(*(F.col(f"base.{kind}") for kind in PATTERNS), words(F.col("revealed.weak")).alias("generalised"),
                                                   words(F.col("revealed.strong")).alias("removed")).alias("private"))


def sanitise(docs: DataFrame, how: Disclosure = Disclosure()) -> DataFrame:
    """The rows and columns of ``docs``, with a placeholder such as ``<email>`` for each private span of ``text``
    and nothing for removed words. Overlapping spans become one."""
    packed, columns = _packed(docs)

    def labelled(kind: str) -> Column:
        label = F.lit({"removed": "", "generalised": "<name>"}.get(kind, f"<{kind}>")).alias("label")
        return F.transform(F.col("private")[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label))

    spans = F.array_sort(F.concat(*map(labelled, (*PATTERNS, "generalised", "removed"))))

    def rebuilt(spans: Column) -> Column:
        def cut(done: Column, s: Column) -> Column:
            kept = F.substring(F.col("text"), done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
            added = F.when(s["start"] >= done["at"], F.concat(kept, s["label"])).otherwise("")
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(added)).alias("parts"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return bound(F.aggregate(spans, begin, cut), lambda done: F.concat(
            F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text"))))

    text = F.when(F.size("spans") > 0, rebuilt(F.col("spans"))).otherwise(F.col("text"))
    marked = sanitised_spans(packed, how).withColumn("spans", spans)
    return marked.withColumn("text", text).select(*columns)


def _listed(kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(F.col("private")[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def span_digest(found: DataFrame) -> DataFrame:
    """Per row with ``doc_id`` and ``private``: matches per kind, a digest of their places, and all spans."""
    return found.select("doc_id", *(F.size(f"private.{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_listed(tuple(PATTERNS)), 256).alias("base_sha256"),
                        _listed((*PATTERNS, "generalised", "removed")).alias("spans"))


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document."""
    return span_digest(sanitised_spans(read(spark, folder, "documents").select("doc_id", "text")))
