"""Finding benchmark passages in training documents by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words. A document that
contains a window contains every word of it, so one of them is enough to find
all candidates: the word that is rarest in the documents. Documents join the
windows on that word only; a candidate must then fit between the document's
ends, and counts if the document has the window's words exactly there.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosscheck.workspace import materialize

WINDOW = 10
#: A table with less text than this is sent to every task; a larger one is joined by shuffling both sides.
BROADCAST_BYTES = 64 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.length(text) == F.octet_length(text)  # then every character is ASCII
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Words of lower-cased ASCII letters, digits and any other non-ASCII characters; NULL has none."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def sized(table: DataFrame, column: str) -> DataFrame:
    """The table with a broadcast hint if its text is measured to be small enough."""
    size = table.agg(F.sum(F.octet_length(column) + 32)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """item_id and window (its words joined by spaces) for every window of every item, once each."""
    cut = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.expr(f"sequence(1, greatest(size(w) - {size - 1}, 1))")
    return cut.withColumn("at", F.explode(starts)).select("item_id", F.array_join(F.slice("w", F.col("at"), size), " ").alias("window")).distinct()


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """window, n, word and offset: each window's rarest word in ``docs`` and where it stands in the window."""
    entries = windows.select("window", F.split("window", " ").alias("w")).select("window", F.size("w").alias("n"), F.posexplode("w").alias("offset", "word"))
    vocabulary = materialize(entries.select("word").distinct(), "benchmark-words")
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).join(sized(vocabulary, "word"), "word")
    counts = seen.groupBy("word").count()
    ranked = entries.join(counts, "word")  # a window with a word that no document has occurs nowhere
    complete = Window.partitionBy("window")
    first = Window.partitionBy("window").orderBy("count", "word", "offset")
    ranked = ranked.withColumn("found", F.count("*").over(complete)).withColumn("order", F.row_number().over(first))
    return ranked.where("found = n AND order = 1").select("window", "n", "word", "offset")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_words, n_hit and hits.

    ``hits`` lists the windows that occur; ``n_hit`` counts document words
    inside any occurrence. Rows that repeat both doc_id and text get equal
    results, and NULL ids and texts are kept. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prefix = materialize(rarest_words(item_windows(items, size).select("window").distinct(), docs), "window-prefixes")
    placed = docs.select("doc_id", "text_hash", words(F.col("text")).alias("w"))
    placed = placed.select("doc_id", "text_hash", F.size("w").alias("n_words"), F.posexplode("w").alias("position", "word"))
    start = F.col("position") - F.col("offset")
    candidates = placed.join(sized(prefix, "window"), "word").where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
    candidates = candidates.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(start.alias("start"), "n", "window")).alias("candidates"))

    left, right = docs.alias("d"), candidates.alias("c")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    verified = left.join(right, same, "left").select("d.doc_id", "d.text_hash", words(F.col("text")).alias("w"), "candidates")
    # The words are bound once per row, however many candidates there are.
    exact = F.expr(
        "transform(array(w), w -> filter(coalesce(candidates, array()),"
        " c -> array_join(slice(w, c.start + 1, c.n), ' ') = c.window))[0]"
    )
    return verified.select("doc_id", "text_hash", F.size("w").cast("long").alias("n_words"), exact.alias("m")).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.expr("size(array_distinct(flatten(transform(m, c -> sequence(c.start, c.start + c.n - 1)))))").cast("long").alias("n_hit"),
        F.expr("array_distinct(m.window)").alias("hits"),
    )


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, item_ids (as sorted strings) and contaminated.

    An item without id marks words but is not listed.
    """
    found = materialize(contamination(docs, items, size), "contamination")
    hits = found.where("n_hit > 0").select("doc_id", "text_hash", F.explode("hits").alias("window")).distinct()
    listed = hits.join(item_windows(items, size), "window").groupBy("doc_id", "text_hash")
    listed = listed.agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    f, i = found.alias("f"), listed.alias("i")
    same = F.col("f.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("f.text_hash") == F.col("i.text_hash"))
    none = F.array().cast("array<string>")
    return f.join(i, same, "left").select(
        "f.doc_id", "n_words", "n_hit", F.coalesce("item_ids", none).alias("item_ids"), (F.col("n_hit") > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns."""
    hit = contamination(docs, items, size).where("n_hit > 0").select("doc_id", "text_hash").alias("hit")
    same = F.col("docs.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.xxhash64("docs.text") == F.col("hit.text_hash"))
    return docs.alias("docs").join(hit, same, "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search every document of a folder for its benchmark items; the items are reported by count and hash."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return find_items(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
