"""Personal data in texts, and the terms around it that would give it away.

Addresses and numbers are found by pattern.  Each is a protected entity.  A term is
disclosive when it keeps turning up in paragraphs with one entity and seldom in others:
counts over the whole corpus estimate how uncertain the entity is once the term is known,
and terms that leave less than ``LEAST_UNCERTAINTY`` bits are removed wherever they stand,
in every text.  A name that an address spells out is tied to it from its first use on; other
terms must turn up beside the entity in ``LEAST_CONTEXTS`` different paragraphs.

A paragraph is a line, or a stretch of at most ``LONGEST_PARAGRAPH`` characters of one.

All work is done by built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.common import BROADCAST_ROWS, join_notes
from feedlake.session import cut_lineage

# Leftmost, non-overlapping matches.  The conditions in front only save time: a match
# begins where a run of its characters begins, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
NEEDS = {"email": "@", "phone": "+"}
TERM_CHARACTERS = r"\p{L}\p{N}_"
LEAST_CONTEXTS = 3
LEAST_UNCERTAINTY = 1.0
LONGEST_PARAGRAPH = 2000


def _located(text: Column, pattern: str | Column) -> Column:
    """Matches as an array of (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["between"])
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"),
                                               pair["value"].alias("value"))))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("between")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, none, add)).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, with its digits added up."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def entities(text: Column) -> Column:
    """Personal data of a text: (start, order, end, value), sorted; ``order`` is the
    position in ``KINDS``.  Null for a null text."""
    def of(order: int, kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        spans = F.transform(valid, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), s["value"].alias("value")))
        none = F.array().cast("array<struct<start:int,order:int,end:int,value:string>>")
        return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(none) if kind in NEEDS else spans

    found = [of(order, kind) for order, kind in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, f"[^{TERM_CHARACTERS}]+"), lambda w: w != ""))


def _paragraphs(text: Column) -> Column:
    """Lines; longer ones are cut between words, or anywhere if a word is too long itself."""
    stretch = rf".{{1,{LONGEST_PARAGRAPH - 1}}}(?:\s|$)|.{{1,{LONGEST_PARAGRAPH}}}"
    return F.flatten(F.transform(F.split(text, "\n"), lambda line: F.when(
        F.length(line) > LONGEST_PARAGRAPH, F.regexp_extract_all(line, F.lit(f"(?s){stretch}"), F.lit(0))).otherwise(F.array(line))))


def _names(entity: Column) -> Column:
    """Hashes of the names that an address spells out before its @; none for numbers."""
    user = F.when(F.contains(entity, F.lit("@")), F.substring_index(entity, "@", 1)).otherwise("")
    return F.transform(F.array_distinct(F.regexp_extract_all(user, F.lit(r"\p{L}{2,}"), F.lit(0))), lambda n: F.xxhash64(n))


def disclosive_terms(docs: DataFrame) -> DataFrame:
    """``word``: hashes of the lower-case terms that disclose an entity."""
    lines = docs.select(F.explode(_paragraphs(F.col("text"))).alias("line")).select("line", entities(F.col("line")).alias("entities"))
    # Words inside an entity are no terms; no entity goes beyond its line.
    blank = F.aggregate("entities", F.col("line"), lambda line, e: F.concat(
        F.substring(line, F.lit(1), e["start"]), F.repeat(F.lit(" "), e["end"] - e["start"]), F.substring(line, e["end"] + 1, F.length(line))))
    words = F.array_distinct(F.transform(_words(blank), lambda w: F.xxhash64(F.lower(w))))
    lines = lines.select(F.array_distinct(F.transform("entities", lambda e: F.lower(e["value"]))).alias("entities"), words.alias("words"))
    beside = (lines.select(F.explode("entities").alias("entity"), F.xxhash64("words").alias("context"), "words")
              .withColumn("names", _names(F.col("entity")))
              .select("entity", "context", "words", "names", F.explode(F.array_union("words", "names")).alias("word"))
              .withColumn("named", F.array_contains("names", F.col("word")))
              .withColumn("stands", F.when(F.col("named"), F.array_contains("words", F.col("word")).cast("int")).otherwise(1)))
    # Copies of one paragraph are one context, but each counts as an occurrence.
    often = (beside.groupBy("entity", "word", "context").agg(F.count("*").alias("n"), F.sum("stands").alias("stands"), F.max("named").alias("named"))
             .groupBy("entity", "word").agg(F.sum("n").alias("beside"), F.sum("stands").alias("stands"), F.max("named").alias("named"),
                                            F.count("*").alias("contexts"))
             .where((F.col("contexts") >= LEAST_CONTEXTS) | F.col("named")))
    corpus = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("anywhere"))
    # An address says its names even where they don't stand beside it as words.
    said = F.col("anywhere") + F.col("beside") - F.col("stands")
    return often.join(corpus, "word").where(F.log2(said / F.col("beside")) < LEAST_UNCERTAINTY).select("word").distinct()


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entities`` and ``spans`` for every row of ``doc_id`` and ``text``.

    ``spans`` holds the entities and all disclosive terms outside them.  A null text
    counts as empty; an empty text has neither.  Ids are distinct.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bare = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["order"].alias("order"), e["end"].alias("end")))
    marked = texts.select("doc_id", entities(F.col("text")).alias("entities")).select("doc_id", bare.alias("entities"))
    disclosive = cut_lineage(disclosive_terms(texts))
    small = disclosive.count() <= BROADCAST_ROWS
    # The terms of each text as they are written there, as one pattern.
    forms = (texts.select("doc_id", F.explode(_words(F.col("text"))).alias("form")).withColumn("word", F.xxhash64(F.lower("form")))
             .join(F.broadcast(disclosive) if small else disclosive, "word").groupBy("doc_id").agg(F.collect_set("form").alias("forms")))
    pattern = F.concat(F.lit(f"(?<![{TERM_CHARACTERS}])(?:"), F.array_join("forms", "|"), F.lit(f")(?![{TERM_CHARACTERS}])"))
    terms = join_notes(texts, forms.select("doc_id", pattern.alias("pattern")), "inner").select("doc_id", F.transform(
        _located(F.col("text"), F.col("pattern")), lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index("term")).alias("order"), s["end"].alias("end"))).alias("terms"))
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    both = F.when(F.col("terms").isNull(), F.col("entities")).otherwise(F.array_sort(F.concat("entities", outside)))
    return marked.join(terms, "doc_id", "left").select("doc_id", "entities", both.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["order"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with each entity generalised to its kind, such as ``[email]``, and
    disclosive terms to ``[term]``; other text and columns stay as they are."""
    spans = find_disclosures(docs).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias("_spans"))
    kinds = F.array(*map(F.lit, KINDS))

    def replace(done: Column, s: Column) -> Column:
        # ``to`` is where all spans so far have ended; what lies between it and the next one stays.
        between = F.substring(F.col("text"), done["to"] + 1, F.greatest(s["start"] - done["to"], F.lit(0)))
        marker = F.concat(F.lit("["), F.element_at(kinds, s["order"] + 1), F.lit("]"))
        return F.struct(F.concat(done["pieces"], F.array(between, marker)).alias("pieces"), F.greatest(done["to"], s["end"]).alias("to"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["pieces"], ""), F.substring(F.col("text"), done["to"] + 1, F.length("text")))

    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("to"))
    text = F.aggregate("_spans", start, replace, finish)
    joined = join_notes(docs, spans, "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)).select(docs.columns)
