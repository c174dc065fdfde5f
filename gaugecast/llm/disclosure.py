"""Personal data found and sanitised in documents, with Spark expressions alone.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Removing
them is not enough where the words around them give them away.  How strongly a
term reveals an entity is measured over the corpus: their pointwise mutual
information as a share of the entity's information content, from the numbers of
documents that hold the entity, the term, and both, wherever they stand.  In
documents with the entity, terms above one threshold are generalised and terms
above a second one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.materialize import materialize

#: Kinds in the order that breaks ties between spans.  Possessive quantifiers and
#: the look-behinds keep the search linear in long unbroken texts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalised", "removed")
IP_VALUE = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
TERM = r"[\p{L}\p{N}_]{3,}"
MARK, NOT_MARK = "\x01", "\x02"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def passes(kind: str, found: Column) -> Column:
    """Whether a pattern's match is of its kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(IP_VALUE)
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.length(digits)
    if kind == "phone":
        return count.between(9, 15)

    def weighed(total: Column, place: Column) -> Column:
        digit = digits.substr(count - place + 1, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return count.between(12, 19) & (F.aggregate(F.sequence(F.lit(1), count), F.lit(0), weighed) % 10 == 0)


def spans_of(text: Column, pattern: Column, kind: int, accepted) -> Column:
    """The accepted leftmost matches as spans of code points, end exclusive."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(NOT_MARK)), pattern, F.lit(f"{MARK}$0{MARK}"))
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.array(F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(SPANS)
        spans = F.when(state["inside"] & accepted(part), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    return F.aggregate(F.split(marked, MARK), start, step, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """All personal data in a text by start, then kind."""
    needs = {"email": "@", "phone": "+", "ip": "."}
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = spans_of(text, F.lit(pattern), number, lambda part, kind=kind: passes(kind, part))
        found.append(F.when(F.contains(text, F.lit(needs[kind])), spans).otherwise(F.array().cast(SPANS)) if kind in needs else spans)
    return F.array_sort(F.concat(*found))


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def surroundings(text: Column, span: Column, reach: int) -> Column:
    """The words within ``reach`` characters of a span, without those that the limit cuts through."""
    start, end = span["start"], span["end"]
    # One character more than the reach tells whether a word goes on beyond it.
    before = text.substr(F.greatest(start - reach - 1, F.lit(0)) + 1, F.least(start, F.lit(reach + 1)))
    after = text.substr(end + 1, F.lit(reach + 1))
    before = F.when(start > reach, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    after = F.when(F.length(after) > reach, F.regexp_replace(after, r"\S++$", "")).otherwise(after)
    return F.lower(F.concat_ws(" ", F.trim(before), F.trim(after)))


def revealing_terms(found: DataFrame, reach: int, support: int, generalise: float, remove: float) -> DataFrame:
    """``doc_id, generalised, removed``: the terms that disclose a document's entities; of ``found`` (doc_id, text, spans)."""
    total = found.count()
    outside = F.lower(replaced(F.col("text"), F.col("spans"), F.array_repeat(F.lit(" "), len(KINDS))))
    terms = F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0))).alias("terms")
    entity = lambda s: F.lower(F.col("text").substr(s["start"] + 1, s["end"] - s["start"]))
    seen = F.transform("spans", lambda s: F.struct(entity(s).alias("entity"), F.xxhash64(surroundings(F.col("text"), s, reach)).alias("context_id")))
    # An entity counts once a document, with the surroundings of one mention.
    once = F.filter("seen", lambda m, i: (i == 0) | (F.get("seen", i - 1)["entity"] != m["entity"]))
    mentions = found.where("size(spans) > 0").select("doc_id", terms, F.array_sort(seen).alias("seen"))
    mentions = materialize(mentions.select("doc_id", "terms", F.explode(once).alias("mention")).select("doc_id", "mention.*", "terms"))

    with_entity = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"), F.countDistinct("context_id").alias("contexts"))
    with_entity = materialize(with_entity.where(F.col("contexts") >= support).drop("contexts"))
    near = mentions.join(with_entity, "entity", "left_semi").select("entity", "context_id", F.explode("terms").alias("term"))
    both = near.groupBy("entity", "term").agg(F.count("*").alias("both"), F.countDistinct("context_id").alias("contexts"))
    both = materialize(both.where(F.col("contexts") >= support))

    # Counted before the join, so that what is shuffled grows with the vocabulary, not with the words.
    with_term = found.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    information = F.log(F.lit(total) / F.col("with_entity"))
    mutual = F.log(F.lit(total) * F.col("both") / F.col("with_entity") / F.col("with_term"))
    revealing = both.join(with_term, "term").join(with_entity, "entity").where(information > 0).withColumn("disclosure", mutual / information)
    revealing = revealing.where(F.col("disclosure") >= generalise)
    terms = mentions.select("doc_id", "entity").distinct().join(revealing, "entity").groupBy("doc_id", "term").agg(F.max("disclosure").alias("disclosure"))
    strong = F.col("disclosure") >= remove
    return terms.groupBy("doc_id").agg(F.collect_list(F.when(~strong, F.col("term"))).alias("generalised"), F.collect_list(F.when(strong, F.col("term"))).alias("removed"))


def find_personal_data(docs: DataFrame, reach: int = 60, support: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``docs`` (doc_id, text and columns of other names) with ``base`` and ``spans``, arrays of (start, kind, end).

    ``base`` holds the personal data itself, ``spans`` also the revealing terms.
    Terms are judged wherever they stand in a document with the entity, if the
    entity has ``support`` different surroundings in those documents, ``reach``
    characters on either side; so copies of one passage are no evidence.
    A null text is empty.  Rows without a doc_id get their base spans alone; rows
    that share one are counted each and get each other's terms.
    """
    found = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("base", base_spans(F.col("text")))
    terms = materialize(revealing_terms(found.select("doc_id", "text", F.col("base").alias("spans")), reach, support, generalise, remove))
    found = found.join(terms.hint("shuffle_hash"), "doc_id", "left")
    added = []
    for kind in ("generalised", "removed"):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])(?:"), F.array_join(kind, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
        spans = spans_of(F.col("text"), pattern, KINDS.index(kind), lambda part: F.lit(True))
        apart = F.filter(spans, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        added.append(F.when(F.size(kind) > 0, apart).otherwise(F.array().cast(SPANS)))
    return found.withColumn("spans", F.array_sort(F.concat("base", *added))).drop("generalised", "removed")


def replaced(text: Column, spans: Column, names: Column) -> Column:
    """The text with each span's content replaced by what ``names`` holds for its kind."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        kept = F.concat(state["text"], text.substr(state["at"] + 1, span["start"] - state["at"]), names[span["kind"]])
        clean = F.when(span["start"] >= state["at"], kept).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), clean.alias("text"))

    rebuilt = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span's content replaced by its kind in brackets, and removed terms taken out."""
    return replaced(text, spans, F.array(*(F.lit("" if k == "removed" else "[term]" if k == "generalised" else f"[{k}]") for k in KINDS)))
