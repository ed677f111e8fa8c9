"""Drop lines that several documents repeat, such as menus, notices and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from frostmart.llm.shared import lower_ascii, renamed, sized, written

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at either end, A-Z as a-z."""
    return lower_ascii(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """`docs` with `text` rebuilt from the lines that stay, and their `line_counts`.

    A line whose key has at least `min_chars` characters and occurs in at least
    `min_documents` documents stays only in the one with the smallest doc_id,
    there every time it occurs. `line_counts` is a struct of `lines`, the lines
    before, and `dropped`. A null or empty text is one empty line. Rows that
    repeat a doc_id are the same document; a null doc_id sorts after all others.
    A doc_id is a whole number, or text that reads as one.

    Only hashes, ids and positions of lines are shuffled to find repeats, and
    counting starts map-side, so a line found in every document costs no more
    than any other. Texts are shuffled once, to meet their dropped positions.
    """
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    keyed = (
        docs.select(doc.alias("doc"), F.xxhash64(text).alias("row_text"), F.posexplode(F.split(text, "\n")))
        .select("doc", "row_text", "pos", line_key(F.col("col")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "row_text", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Written first, so that a line found everywhere needs no task of its own: either every task
    # gets the repeated lines, or Spark sees their sizes and splits the largest.
    repeated = written(
        keyed.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.min("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"),
        "repeated-lines",
    )
    dropped = (
        keyed.join(sized(repeated), ["h1", "h2"])
        .where("doc <> keeper")
        .groupBy(F.col("doc").alias("row_doc"), "row_text")
        .agg(F.collect_set("pos").alias("row_dropped"))
    )
    kept_docs, names = renamed(docs)
    own_text = F.coalesce(names["text"], F.lit(""))
    keys = {"row_doc": F.coalesce(F.col(names["doc_id"]).cast("long"), F.lit((1 << 63) - 1)), "row_text": F.xxhash64(own_text)}
    split = kept_docs.withColumns(keys).join(dropped, ["row_doc", "row_text"], "left").withColumns(
        {
            "row_lines": F.split(own_text, "\n"),
            "row_dropped": F.coalesce("row_dropped", F.array().cast("array<int>")),
        }
    )
    # `row_lines` is named twice here, so it is split once per row and not once per line.
    kept = F.array_except(F.sequence(F.lit(0), F.size("row_lines") - 1), "row_dropped")
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get("row_lines", i)), "\n")
    counts = F.struct(
        F.size("row_lines").cast("long").alias("lines"), F.size("row_dropped").cast("long").alias("dropped")
    )
    return split.select(
        *[(rebuilt if c == "text" else F.col(at)).alias(c) for c, at in names.items()],
        counts.alias("line_counts"),
    )
