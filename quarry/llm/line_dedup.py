"""Removal of passages that repeat across documents, found by winnowing line hashes.

A passage is a run of whole lines with at least ``min_words`` words. Only lines
with words count; blank lines neither break nor make a run.

1. Every line is hashed. From each line on, the shortest run that reaches
   ``min_words`` is a window, and the line with the smallest hash in a window is a
   fingerprint. Two documents that share a passage share a whole window of it, and so
   at least one fingerprint: none is missed.
2. Fingerprints that occur in one place only are set aside; their lines cannot
   be part of a repeated passage.
3. Around the others, matches are extended both ways: the window that starts at
   a line and the window that ends at it are compared as a whole. Any line of a
   repeated passage lies in one of the two, so together they cover the passage from
   its first to its last line.
4. The earliest place of each window, by document id and line, keeps its text.
   Later ones are removed. The earliest copy of a line is thus never lost.

All steps are DataFrame operations on hashes; texts are not shuffled until a
caller asks for the cleaned ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import written

MIN_WORDS = 50


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """One row per line and direction: the window's content hash, fingerprint and place."""
    line = F.trim(F.col("line"))
    lines = (
        docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("version"),
                    F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("at", "line"))
        .select("id", "version", "at", F.xxhash64(line).alias("hash"),
                F.regexp_count("line", F.lit(r"\S+")).cast("bigint").alias("words"))
        .where("words > 0")
        .repartition("id", "version")
        .dropDuplicates(["id", "version", "at"])
    )
    doc = Window.partitionBy("id", "version")
    ends = F.sum("words").over(doc.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("word_end", ends).withColumn("word_start", F.col("word_end") - F.col("words"))
    onward = doc.orderBy("word_start").rangeBetween(0, min_words - 1)
    back = doc.orderBy("word_end").rangeBetween(1 - min_words, 0)

    def window(frame) -> Column:
        return F.struct(
            F.sum("words").over(frame).alias("words"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content"),
            F.min("hash").over(frame).alias("fingerprint"),
            F.min(F.struct("hash", "at")).over(frame)["at"].alias("fingerprint_at"),
            F.min("at").over(frame).alias("first"),
            F.max("at").over(frame).alias("last"),
        )

    return (
        lines.select("id", "version", window(onward).alias("onward"), window(back).alias("back"))
        .select("id", "version", F.explode(F.array("onward", "back")).alias("window"))
        .select("id", "version", "window.*")
        .where(F.col("words") >= min_words)
        .drop("words")
    )


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_words: int = MIN_WORDS
) -> DataFrame:
    """Runs of lines that repeat an earlier passage: (id, version, first_line, last_line).

    ``version`` is the hash of the document's text. Rows equal in id and text are one
    document. Rows without an id come before all others. A passage that overlaps its
    own first occurrence, such as a line repeated a few times in a row, is no repeat.
    """
    windows = written(_windows(docs, id_col, text_col, min_words))
    recurring = written(
        windows.select("fingerprint", "id", "version", "fingerprint_at").distinct()
        .groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    places = written(windows.join(recurring, "fingerprint", "left_semi").drop("fingerprint", "fingerprint_at"))
    earliest = written(
        places.groupBy("content")
        .agg(F.min(F.struct("id", "version", "first", "last")).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    elsewhere = ~(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("version") == F.col("kept.version")))
    later = places.join(earliest, "content").where(elsewhere | (F.col("first") > F.col("kept.last")))
    runs = Window.partitionBy("id", "version").orderBy("line")
    return (
        later.select("id", "version", "first", "last").distinct()
        .repartition("id", "version")
        .select("id", "version", F.explode(F.sequence("first", "last")).alias("line"))
        .distinct()
        .withColumn("run", F.col("line") - F.row_number().over(runs))
        .groupBy("id", "version", "run")
        .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
        .drop("run")
    )


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    length_col: str | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The documents without their later repeated passages, all columns kept.

    A document that had words and consists of repeats only is left out. Null and
    empty texts and all documents without a repeat come back as they were.
    ``length_col`` names a column that holds the text's length and follows it.
    """
    runs = repeated_lines(docs, id_col, text_col, min_words=min_words)
    removed = runs.groupBy("id", "version").agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
    left = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), _text_hash(text_col).alias("version"))
    removed = removed.select(F.col("id").alias("removed_id"), F.col("version").alias("removed_version"), "runs")
    same = F.col("id").eqNullSafe(F.col("removed_id")) & (F.col("version") == F.col("removed_version"))
    kept_lines = F.filter(
        F.split(F.col("row")[text_col], "\n", -1),
        lambda _, at: ~F.exists("runs", lambda r: at.between(r["first_line"], r["last_line"])),
    )
    text = F.when(F.col("runs").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept_lines, "\n"))
    rows = left.join(removed, same, "left").select("row", "runs", text.alias("text"))
    rows = rows.where(F.col("runs").isNull() | F.col("text").rlike(r"\S"))
    changed = {text_col: F.col("text")}
    if length_col:
        changed[length_col] = F.when(F.col("runs").isNull(), F.col("row")[length_col]).otherwise(F.length("text"))
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
