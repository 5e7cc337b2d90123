"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, sequence, xxhash64

from tallyhouse.runtime import broadcast_if_small, checkpoint, spread


def fuzzy_match_edges(df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the ``id`` values of rows with the same ``block`` and matching ``text``.

    Texts match if they are equal or differ by one inserted, deleted or substituted code point. This holds exactly when
    they share a pattern ``head + at most one code point + tail``. All texts that share a pattern match one another,
    so one edge from each to the lowest id gives the same connected components as all pairs would. The cost is
    linear in the number of texts, regardless of block size.
    """
    df = checkpoint(df.select("id", "block", "text"))
    distinct_texts = checkpoint(
        df.groupBy("block", "text").agg(F.min("id").alias("id"))
    )
    exact_matches = df.join(
        distinct_texts.withColumnRenamed("id", "lowest"), ["block", "text"]
    )

    # Even cuts split between two code points; odd cuts delete one.
    pattern_cols = ["block", "head", "tail"]
    patterns = (
        spread(distinct_texts, "id")
        .withColumn("cut", explode(sequence(lit(0), length("text") * 2)))
        .selectExpr(
            "id",
            "block",
            "left(text, cut div 2) AS head",
            "substr(text, (cut + 3) div 2) AS tail",
        )
        .withColumn("digest", xxhash64(*pattern_cols))
    )
    # Most patterns match only one text. Filter those out by hash, then group by the full pattern in case of collisions.
    duplicate_digests = (
        patterns.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = checkpoint(
        patterns.join(broadcast_if_small(duplicate_digests), "digest", "left_semi")
    )
    fuzzy_matches = candidates.join(
        candidates.groupBy(*pattern_cols).agg(F.min("id").alias("lowest")), pattern_cols
    )

    return (
        exact_matches.select("id", "lowest")
        .union(fuzzy_matches.select("id", "lowest"))
        .toDF("a", "b")
        .filter("a <> b")
    )
