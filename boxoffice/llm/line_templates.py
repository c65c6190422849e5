"""Recurring lines by a tree of line templates.

Lines are filed in a tree of fixed depth: by their number of tokens, then by their leading
tokens. In a leaf, the tokens that most documents have at the same position are part of a template;
other tokens, and all with a digit, are variable fields. How many documents are most differs from
template to template, so a line is tried with every limit that tells its own tokens apart. Lines
with a template that recurs across documents are boilerplate and are dropped. So are lines without
a field that recur word for word, for which fewer documents are enough.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.llm.tables import keep

LEADING_TOKENS = 3
MIN_TEXTS = 20
MIN_COPIES = 5
FIELD = "<*>"


def file_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """``text_key``, ``position``, ``line_key``, ``leaf`` and ``tokens`` of every line with a token."""
    # A column computed beside posexplode is computed again for every line, so the key comes first.
    texts = docs.select(F.md5(F.col(text_col).cast("binary")).alias("text_key"), F.col(text_col).alias("text"))
    lines = texts.select("text_key", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    # Possessive and tied to the token's start, so each character is read once.
    masked = F.regexp_replace(F.trim("line", F.lit(" \t\r\f\v")), r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)
    tokens = F.split(masked, r"\s+")
    return (lines.filter(r"line rlike '\\S'").withColumn("tokens", tokens)
            .select("text_key", "position", F.xxhash64("tokens").alias("line_key"),
                    F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"), "tokens"))


def _count_texts(parts: DataFrame, crowded: DataFrame, *keys: str) -> DataFrame:
    """Number of texts, ``seen``, for all ``keys`` of ``parts``, which has a row for each line and keys.

    The lines' numbers of texts are added up; a text that has several of the lines counts once.
    """
    again = (parts.join(crowded, "line_key").groupBy(*keys, "text_key").agg((1 - F.count("*")).alias("n_texts"))
             .filter("n_texts < 0").select(*keys, "n_texts"))
    return parts.select(*keys, "n_texts").unionByName(again).groupBy(*keys).agg(F.sum("n_texts").alias("seen"))


def recurring_lines(filed: DataFrame, min_texts: int = MIN_TEXTS, min_copies: int = MIN_COPIES) -> DataFrame:
    """``line_key`` of all lines with a template that is in ``min_texts`` texts or more, and of those
    without a field that are in ``min_copies`` texts or more.

    ``filed`` comes from ``file_lines`` and is read several times: pass a written table.
    Copies of a text count once. At least half of a template's tokens must be fixed. Only lines in
    leaves that enough texts reach are compared, and only different lines, so a line that a third
    of all documents share is one row.
    """
    places = keep(filed.select("leaf", "line_key", F.xxhash64("text_key").alias("text_key"),
                               (~F.array_contains("tokens", FIELD)).alias("plain")).distinct())
    copied = (places.filter("plain").groupBy("line_key").count().filter(F.col("count") >= min_copies)
              .select("line_key"))
    busy = keep(places.select("leaf", "text_key").distinct().groupBy("leaf").count()
                .filter(F.col("count") >= min_texts).select("leaf"))
    reached = places.join(busy, "leaf", "left_semi")
    counts = reached.groupBy("line_key").agg(F.count("*").alias("n_texts"))
    crowded = keep(reached.groupBy("leaf", "text_key").agg(F.collect_list("line_key").alias("lines"))
                   .filter(F.size("lines") > 1).select("text_key", F.explode("lines").alias("line_key")))
    lines = keep(filed.join(busy, "leaf", "left_semi").groupBy("line_key", "leaf")
                 .agg(F.any_value("tokens").alias("tokens")).join(counts, "line_key"))
    fields = lines.select("line_key", "leaf", "n_texts", F.size("tokens").alias("size"),
                          F.posexplode("tokens").alias("place", "token"))
    common = keep(_count_texts(fields.filter(F.col("token") != FIELD), crowded, "leaf", "place", "token")
                  .filter(F.col("seen") >= min_texts))
    # A frequent value of a field is still rarer than the words around it: a line's templates are
    # its most common token, its two most common ones, and so on.
    down = Window.partitionBy("line_key").orderBy(F.desc("seen"))
    parsed = keep(fields.join(common, ["leaf", "place", "token"])
                  .select("line_key", "leaf", "size", "n_texts", F.count("*").over(down).alias("fixed"),
                          F.bit_xor(F.xxhash64("place", "token")).over(down).alias("rest"))
                  .filter(2 * F.col("fixed") >= F.col("size"))
                  .select("line_key", "n_texts", F.xxhash64("leaf", "rest").alias("template")).distinct())
    frequent = keep(_count_texts(parsed, crowded, "template").filter(F.col("seen") >= min_texts).select("template"))
    return parsed.join(frequent, "template").select("line_key").unionByName(copied).distinct()


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    """Texts without the lines at ``positions``; null where there are none."""
    out = []
    for text, dropped in zip(texts, positions):
        gone = () if dropped is None else set(dropped.tolist())
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else None)
    return pd.Series(out, dtype=object)


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS, id_col: str = "doc_id",
                         text_col: str = "text", min_copies: int = MIN_COPIES) -> DataFrame:
    """The id, ``n_lines``, ``n_dropped`` and ``text`` without recurring lines for every row.

    Lines are cut at line feeds and those that stay are joined by them again; lines without a
    token always stay. A null text stays null and has no lines. Repeated rows are repeated.
    """
    filed = keep(file_lines(docs, text_col))
    dropped = keep(recurring_lines(filed, min_texts, min_copies))
    found = keep(filed.select("text_key", "position", "line_key").join(dropped, "line_key", "left_semi")
                 .groupBy("text_key").agg(F.collect_set("position").alias("positions")))
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"),
                       F.md5(F.col(text_col).cast("binary")).alias("text_key"))
    lines = F.split("text", "\n", -1)
    # Only texts that lose lines go to Python.
    held = F.coalesce(_without_lines(F.when(F.col("positions").isNotNull(), F.col("text")), "positions"), "text")
    return rows.join(found, "text_key", "left").select(
        id_col, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).alias("n_dropped"), held.alias("text"))
