"""Personal data in texts: found by form, and by how much other words reveal it.

Emails, IP addresses, payment cards and phone numbers have a recognisable form. Each distinct value of
these is a protected entity. A word that keeps appearing in texts with one entity and seldom elsewhere (a name
that comes with its phone number) discloses the entity just as well, so the corpus is searched for such words:

* evidence is a distinct text that mentions the entity, so copies of a text count once; all its words are tested;
* a word's disclosure is the share of the entity's information that the word gives away,
  ``log(p(entity | word) / p(entity)) / log(1 / p(entity))``, from counts over all distinct texts;
* words at or above the threshold are removed wherever they stand in a text that mentions the entity.

Keys and passwords have no form of their own and are seldom in a second text, but the word before them (``token``) gives
them away. So the same measure is taken of words that announce values with digits: if such a word discloses that a value
follows, the values after it are removed.

Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.tables import read_table, sent_if_small, stored

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
# Stands for a single space or hyphen between two digits, so that a card number is one run of characters.
JOINT = "\u0001"
WORD_CHARS = r"\p{L}\p{N}"
# A word, up to six other characters and a value of six or more characters, one of the first 41 a digit.
ANNOUNCED = rf"(?<![{WORD_CHARS}])\p{{L}}++[^{WORD_CHARS}]{{1,6}}+(?=[{WORD_CHARS}_-]{{0,40}}[0-9])[{WORD_CHARS}_-]{{6,}}+"


def positions(text: Column, pattern: str | Column, kind: str, rank: int) -> Column:
    """Spans (code points, end exclusive) of all matches of ``pattern``, leftmost first and without overlap."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda before, match: F.struct(F.length(before).alias("gap"), match.alias("match")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.filter(found, lambda x: x["match"].isNotNull()), start, step, lambda s: s["spans"])


def formal_spans(text: Column) -> Column:
    """Spans of personal data with a recognisable form. Lookbehinds and possessive runs keep the search linear."""
    none = F.array().cast(SPAN)
    local = "[A-Za-z0-9._%+-]"
    email = positions(text, rf"(?:(?<!{local})|\G){local}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "email", 0)
    ip = positions(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip", 1)
    joined = F.regexp_replace(F.translate(text, JOINT, "\u0002"), "(?<=[0-9])[ -](?=[0-9])", JOINT)
    card = positions(joined, f"[0-9][0-9{JOINT}]++", "card", 2)
    phone = positions(text, r"\+[0-9][ ().0-9-]+[0-9]", "phone", 3)

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    return F.concat(
        F.when(F.contains(text, F.lit("@")), email).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(ip, lambda s: F.forall(
            F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255))).otherwise(none),
        F.when(text.rlike("[0-9](?:[ -]?[0-9]){13}"), F.filter(card, lambda s: F.length(digits(s)).between(14, 19)
               & F.call_function("luhn_check", digits(s)))).otherwise(none),
        F.when(text.rlike(r"\+[0-9]"), F.filter(phone, lambda s: F.length(digits(s)).between(10, 15))).otherwise(none))


def without(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark`` of each span in its place; ``spans`` are in order of start."""
    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]  # a span that begins inside another one only prolongs it
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], kept, mark(span))).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of its ``spans`` (in order of start), all other characters where they were."""
    def step(state: Column, span: Column) -> Column:
        start, end = F.greatest(span["start"], state["at"]), F.greatest(span["end"], state["at"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.substring(text, state["at"] + 1, start - state["at"]),
                                                  F.repeat(F.lit(" "), end - start)).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def texts_per_word(corpus: DataFrame, texts: DataFrame) -> DataFrame:
    """(word, with_word, elsewhere): number of distinct texts of ``corpus`` (digest, text) with each word, and of those not in ``texts``.

    Counts are added up before any join, so that a frequent word is one row and not one for each text it is in.
    """
    words = F.array_distinct(F.transform(F.split("text", rf"[^{WORD_CHARS}]+"), F.lower))
    return (corpus.dropDuplicates(["digest"]).join(texts.select("digest", F.lit(0).alias("new")), "digest", "left")
            .select(F.explode(words).alias("word"), F.coalesce("new", F.lit(1)).alias("new"))
            .groupBy("word").agg(F.count("*").alias("with_word"), F.sum("new").alias("elsewhere")))


def disclosing_words(counts: DataFrame, total: DataFrame, texts: DataFrame, threshold: float, min_evidence: int) -> DataFrame:
    """(entity, word) pairs whose disclosure reaches ``threshold``.

    ``texts`` are the distinct ones that mention ``entities``, with their other ``words``; ``counts`` is their
    :func:`texts_per_word`. All counts are numbers of distinct texts, of which there are ``total``.
    """
    mentions = sent_if_small(stored(texts.select(F.explode("entities").alias("entity")).groupBy("entity")
                                    .agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= min_evidence)))
    together = (
        texts.select(F.explode("entities").alias("entity"), "words").join(mentions.select("entity"), "entity", "left_semi")
        .select("entity", F.explode("words").alias("word"))
        .groupBy("entity", "word").agg(F.count("*").alias("both")).where(F.col("both") >= min_evidence)
    )
    share = F.col("with_entity") / F.col("total")

    def disclosure(with_word: Column) -> Column:
        return F.log(F.col("both") / with_word / share) / -F.log(share)

    # A word is in at least as many texts as it is in texts with personal data. That bounds its disclosure from above, so
    # everyday words are settled before the counts of the whole corpus are looked up.
    least = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("at_least"))
    possible = (together.join(least, "word").join(mentions, "entity").crossJoin(F.broadcast(total))
                .where((share < 1) & (disclosure(F.col("at_least")) >= threshold)))
    with_word = F.col("at_least") + F.coalesce("elsewhere", F.lit(0))
    return possible.join(counts, "word", "left").where(disclosure(with_word) >= threshold).select("entity", "word")


def word_spans(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(digest, span): where the ``words`` (digest, word) stand in ``texts`` (digest, text)."""
    edge = rf"(?<=[{WORD_CHARS}])(?![{WORD_CHARS}])|(?<![{WORD_CHARS}])(?=[{WORD_CHARS}])"
    before = Window.partitionBy("digest").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("value")).over(before), F.lit(0)).cast("int")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), (F.col("start") + F.length("value")).alias("end"), F.lit("word").alias("kind"), "value")
    return (
        texts.join(words.select("digest").distinct(), "digest", "left_semi")
        .select("digest", F.posexplode(F.split("text", edge, -1)).alias("pos", "value"))
        .select("digest", "value", start.alias("start"), F.lower("value").alias("word"))
        .join(words, ["digest", "word"], "left_semi").select("digest", span.alias("span"))
    )


def announced_values(found: DataFrame) -> DataFrame:
    """(digest, word, span) of the values with digits in distinct texts, each with the word right before it."""
    numbered = F.col("text").rlike(rf"[0-9][{WORD_CHARS}_-]{{5}}|[{WORD_CHARS}_-]{{5}}[0-9]")
    texts = found.where(numbered).select("digest", blanked(F.col("text"), F.array_sort("spans")).alias("text")).dropDuplicates(["digest"])
    match, value = F.col("match.value"), F.regexp_extract("match.value", rf"[{WORD_CHARS}_-]+\z", 0)
    span = F.struct((F.col("match.end") - F.length(value)).alias("start"), F.lit(len(KINDS) + 1).alias("rank"), F.col("match.end").alias("end"),
                    F.lit("secret").alias("kind"), value.alias("value"))
    return (texts.select("digest", F.explode(positions(F.col("text"), ANNOUNCED, "secret", 0)).alias("match"))
            .select("digest", F.lower(F.regexp_extract(match, r"^\p{L}+", 0)).alias("word"), span.alias("span")))


def secret_spans(counts: DataFrame, total: DataFrame, values: DataFrame, threshold: float, min_evidence: int) -> DataFrame:
    """(digest, span) of those ``values`` whose announcing word discloses that a value of their text's own follows.

    The protected entity is here the kind, "a text with such a value", not one value, which mostly is in a single text.
    """
    often = (values.groupBy("word").agg(F.count_distinct("digest").alias("both"), F.count_distinct("span.value").alias("different"))
             .where(F.col("different") >= min_evidence))
    with_value = values.agg(F.count_distinct("digest").alias("with_value"))
    share = F.col("with_value") / F.col("total")
    announcing = (often.join(counts, "word").crossJoin(F.broadcast(total)).crossJoin(F.broadcast(with_value))
                  .where((share < 1) & (F.log(F.col("both") / F.col("with_word") / share) / -F.log(share) >= threshold)))
    return values.join(sent_if_small(stored(announcing.select("word"))), "word", "left_semi").select("digest", "span")


def rows_with_spans(docs: DataFrame, threshold: float, min_evidence: int) -> DataFrame:
    """(row, spans): each row of ``docs`` as a struct, so that no column name of the caller can clash, and all its spans."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", "text", formal_spans(F.col("text")).alias("spans"), F.xxhash64("text").alias("digest"))
    entities = F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["value"])))
    rest = F.split(blanked(F.col("text"), F.array_sort("spans")), rf"[^{WORD_CHARS}]+")
    words = F.array_distinct(F.transform(F.filter(rest, lambda w: w != ""), F.lower))
    texts = stored(found.where(F.size("spans") > 0).select("digest", "text", "spans").dropDuplicates(["digest"])
                   .select("digest", "text", entities.alias("entities"), words.alias("words")))
    corpus = found.select("digest", "text")
    total = stored(corpus.agg(F.count_distinct("digest").alias("total")))
    counts = stored(texts_per_word(corpus, texts))
    disclosing = disclosing_words(counts, total, texts, threshold, min_evidence)
    revealing = stored(texts.select("digest", F.explode("entities").alias("entity")).join(disclosing, "entity").select("digest", "word").distinct())
    secrets = secret_spans(counts, total, stored(announced_values(found)), threshold, min_evidence)
    more = (word_spans(texts.select("digest", "text"), revealing).unionByName(secrets)
            .groupBy("digest").agg(F.collect_list("span").cast(SPAN).alias("more")))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPAN))))
    return found.join(sent_if_small(stored(more)), "digest", "left").select("row", spans.alias("spans"))


def find_pii(docs: DataFrame, threshold: float = 0.9, min_evidence: int = 3) -> DataFrame:
    """``docs`` with ``spans``, an array of (start, rank, end, kind, value) in order of start.

    Kinds are email, ip, card and phone, ``word`` for words that disclose one of them (at least ``min_evidence`` different
    texts must show both), and ``secret`` for values that a word announces (with at least ``min_evidence`` different ones).
    NULL and empty texts have no spans. All rows are kept; a column ``spans`` of ``docs`` is replaced.
    """
    return rows_with_spans(docs, threshold, min_evidence).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "spans"], "spans")


def remove_pii(docs: DataFrame, threshold: float = 0.9, min_evidence: int = 3) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, and ``n_chars`` (if there) counted anew."""
    text = F.col("row.text").cast("string")
    clean = F.when(F.size("spans") > 0, without(text, F.col("spans"), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).otherwise(text)
    new = {"text": clean}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(clean).cast(docs.schema["n_chars"].dataType)
    return rows_with_spans(docs, threshold, min_evidence).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the formal spans and all spans."""
    docs = find_pii(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    found = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(found, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    formal = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return docs.select("doc_id", *counts, F.sha2(written(formal), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
