"""Boilerplate lines, found by the number of distinct sites that carry them.

Every line hash gets a HyperLogLog sketch of its sites; sketches merge by
aggregation, so a line on very many pages is summed up before the shuffle.
Lines whose estimate lies near the threshold are counted exactly.

The lines of a copied article are on many sites too, but always beside the
same other lines.  So the texts that hold a widespread line are counted as well:
if they are few, or one text makes up much of all its occurrences, the line
belongs to that text.  It stays, for near-duplicate removal to decide on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read, saved

MIN_SITES = 10      # a line on so many sites, in as many different texts, is boilerplate
MOST_COPIES = 1 / 3  # share of a line's documents that may be copies of one text
SKETCH_LOG_SIZE = 10
NEAR = 0.15         # estimates this close to the threshold are counted; over four standard errors


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _name(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = 1) -> DataFrame:
    """Hashes (column line) of the lines of at least ``min_chars`` characters that are boilerplate."""
    kept = docs.filter("source is not null").select(F.xxhash64("source").alias("site"), F.filter(
        _lines(F.col("text")), lambda x: F.trim(x) != "").alias("lines"))
    named = kept.select("site", F.array_distinct(F.transform("lines", lambda x: F.struct(
        _name(x).alias("line"), (F.length(F.trim(x)) >= min_chars).alias("long")))).alias("lines"))
    lines = saved(named.select("site", F.xxhash64(F.array_sort("lines")).alias("text"), F.explode("lines").alias("x"))
                  .filter("x.long").select("site", "text", "x.line"), "lines")
    # Most lines stand in a few documents; they need no sketch.
    often = lines.groupBy("line").count().filter(F.col("count") >= min_sites).select("line")
    spread = saved(lines.join(often, "line", "left_semi").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR) - 1), "line-spread")
    near = F.col("sites") <= min_sites * (1 + NEAR) + 1
    counted = (lines.join(spread.filter(near).select("line"), "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").count().filter(F.col("count") >= min_sites).select("line"))
    wide = spread.filter(~near).select("line").union(counted)
    texts = lines.join(wide, "line", "left_semi").groupBy("line", "text").agg(F.count("*").alias("copies"))
    return (texts.groupBy("line").agg(F.count("*").alias("texts"), F.max("copies").alias("most"), F.sum("copies").alias("documents"))
            .filter((F.col("texts") >= min_sites) & (F.col("most") <= MOST_COPIES * F.col("documents"))).select("line"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) without the lines that spread over many sites.

    Lines are compared without surrounding blanks; blank lines stay, and so do
    the lines of copied documents and those under ``min_chars`` characters.
    Adds lines_removed, in place of an input column of that name.  Null and
    empty texts stay as they are, repeated rows count as copies, and rows
    without a source count for no site but are cleaned too.
    """
    key = F.xxhash64("doc_id", "text")
    whole = docs.select(F.struct("*").alias("row"), key.alias("key"))
    lines = docs.select(key.alias("key"), F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _name))).alias("line"))
    found = (lines.join(widespread_lines(docs, min_sites, min_chars), "line")
             .groupBy("key").agg(F.collect_set("line").alias("spread")))
    text = F.col("row.text")
    kept = F.filter(_lines(text), lambda x: ~F.array_contains(F.col("spread"), _name(x)))
    cleaned = whole.join(found, "key", "left").withColumn("kept", F.when(F.col("spread").isNotNull(), kept))
    cut = F.col("kept").isNotNull()
    removed = F.when(cut, F.size(_lines(text)) - F.size("kept")).otherwise(0).cast("long")
    return cleaned.select(F.col("row").withField("text", F.when(cut, F.array_join("kept", "\n")).otherwise(text))
                          .withField("lines_removed", removed).alias("row")).select("row.*")


def documents_without_boilerplate(spark, folder: str) -> DataFrame:
    """Every row of ``documents`` with its text freed of lines that ten or more sources carry."""
    return remove_widespread_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_removed")
