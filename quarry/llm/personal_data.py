"""Personal data in texts, and the words around it that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, card and phone
numbers. A text can still point to an entity after its removal if the words
next to it hardly occur elsewhere. How much a word reveals is measured over the whole
corpus: the pointwise mutual information of word and entity, as a share of the
entity's own information content. 1 means that the word names the entity as
clearly as the entity itself. Words over the first threshold are generalised, words over
the second removed.

Everything is a DataFrame operation. Documents are counted by hashes of words and
entities, pre-aggregated in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import count_of_kind, joined_spans, match_spans, written

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalise", "remove")
# A match starts at the first character of a run or where the last match ended, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"(?<!\p{L})\p{L}{3,}+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def entities(text: Column) -> Column:
    """Protected entities of a text: array<struct<kind, start, end, match>> by kind as listed, then start."""
    text = F.coalesce(text, F.lit(""))
    parts_fit = lambda s: F.forall(F.split(s["match"], r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 4) & (
        F.when(F.length(F.ltrim(part, F.lit("0"))) < 4, F.concat(F.lit("0"), F.right(part, F.lit(3))).cast("int")) <= 255))
    found = {
        "email": match_spans(text, EMAIL),
        "ip": F.filter(match_spans(text, IP), parts_fit),
        "card": F.filter(match_spans(text, CARD), lambda s: _passes_luhn(s["match"])),
        "phone": F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s["match"])).between(8, 15)),
    }

    def tagged(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))

    return F.concat(*map(tagged, KINDS))


def _context(text: Column, span: Column, reach: int) -> Column:
    """Words within ``reach`` characters of a span, as array<struct<start, end, match>>."""
    before = F.greatest(span["start"] - reach, F.lit(0))

    def words(start: Column, stop: Column) -> Column:
        # One more character on either side shows whether the outer words are whole.
        low = F.greatest(start - 1, F.lit(0))
        cut = F.substring(text, (low + 1).cast("int"), (stop + 1 - low).cast("int"))
        inside = F.transform(match_spans(cut, TERM), lambda w: F.struct(
            (w["start"] + low).alias("start"), (w["end"] + low).alias("end"), F.lower(w["match"]).alias("match")))
        whole = lambda w: (w["start"] >= start) & (w["end"] <= stop)
        return F.filter(inside, whole)

    return F.concat(words(before, span["start"]), words(span["end"], span["end"] + reach))


def personal_data(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    reach: int = 64,
    min_texts: int = 2,
    generalise_at: float = 0.6,
    remove_at: float = 0.9,
) -> DataFrame:
    """One row per document: ``id_col``, ``version`` and ``spans``, array<struct<kind, start, end>>.

    Spans of the entities come first, by kind and start, then the words to generalise
    and to remove, by start. A word counts only if it stands within ``reach`` characters of
    the entity in ``min_texts`` different texts: one text alone proves no link, and copies are
    one text. ``version`` is the hash of the text; rows equal in id and text are one
    document and each get its result. A null text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    near = lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.xxhash64(s["kind"], F.lower(s["match"])).alias("entity"),
        F.transform(_context(F.col("text"), s, reach), lambda w: F.struct(
            w["start"].alias("start"), w["end"].alias("end"), F.xxhash64(w["match"]).alias("term"))).alias("words"))
    found = written(
        rows.withColumn("found", entities(F.col("text"))).select("id", "version", F.transform("found", near).alias("found"))
    )
    mentions = written(
        found.where(F.size("found") > 0).select("id", "version", F.explode("found").alias("f"))
        .select("id", "version", "f.entity", F.explode("f.words").alias("w")).select("id", "version", "entity", "w.*").distinct()
    )
    spread = lambda keys: (
        mentions.select(*keys, "id", "version").distinct()
        .groupBy(*keys, "version").agg(F.count(F.lit(1)).alias("docs"))
        .groupBy(*keys).agg(F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("texts"))
    )
    pairs = written(spread(["entity", "term"]).where(F.col("texts") >= min_texts).drop("texts"))
    per_entity = written(spread(["entity"]).select("entity", F.col("docs").alias("entity_docs")))
    # Counted per task before the shuffle; a document counts a word once.
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    per_term = rows.select(F.explode(words).alias("word")).groupBy(F.xxhash64("word").alias("term")).agg(
        F.count(F.lit(1)).alias("term_docs"))
    per_term = written(per_term.join(pairs.select("term").distinct(), "term", "left_semi"))
    total = F.lit(float(found.count()))
    revealed = F.log(total * F.col("docs") / (F.col("entity_docs") * F.col("term_docs")))
    share = F.when(total > F.col("entity_docs"), revealed / F.log(total / F.col("entity_docs"))).otherwise(0.0)
    telling = written(
        pairs.join(per_entity, "entity").join(per_term, "term").select("entity", "term", share.alias("share"))
        .where(F.col("share") >= generalise_at)
    )
    terms = (
        mentions.join(telling, ["entity", "term"]).groupBy("id", "version", "start", "end").agg(F.max("share").alias("share"))
        .groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct(
            "start", "end", F.when(F.col("share") >= remove_at, "remove").otherwise("generalise").alias("kind")))).alias("terms"))
    )
    same = found["id"].eqNullSafe(terms["id"]) & (found["version"] == terms["version"])
    plain = lambda spans: F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return found.join(terms, same, "left").select(
        found["id"].alias(id_col), found["version"],
        F.concat(plain(found["found"]), F.coalesce(plain(terms["terms"]), none)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with its entities and generalised words replaced by their kind and removed words left out.

    Where spans overlap, the one that starts first counts.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    mark = lambda kind: F.when(kind == "remove", "").when(kind == "generalise", "[word]").otherwise(F.concat(F.lit("["), kind, F.lit("]")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    between = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    step = lambda state, s: F.when(s["start"] < state["at"], state).otherwise(F.struct(
        s["end"].alias("at"), F.concat(state["out"], between(state["at"], s["start"]), mark(s["kind"])).alias("out")))
    return F.aggregate(ordered, start, step, lambda state: F.concat(
        state["out"], between(state["at"], F.length(text).cast("bigint"))))


def personal_data_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per entity kind, the hash of the entity spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        id_col, *[count_of_kind(F.col("spans"), kind) for kind in KINDS],
        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
