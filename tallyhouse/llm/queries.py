"""Queries that run the operators on a source folder's tables and summarize the results as sizes and checksums.

Each query takes a Spark session and the folder path. The checksums allow row-by-row comparison across runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, lpad, size

from tallyhouse.llm import (
    decontamination,
    language,
    packing,
    personal_data,
    quality,
    repeats,
    simhash,
)
from tallyhouse.llm.personal_patterns import BASE_KINDS
from tallyhouse.llm.pseudo_likelihood import MaskedModel
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.runtime import target_folder


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the source folder.

    Repartition small inputs that have fewer files than partitions. Each file may be a single row group, which would
    leave some cores idle.
    """
    df = spark.read.parquet(f"{source}/{name}.parquet")
    n_partitions = df.rdd.getNumPartitions()
    needs_repartition = (
        n_partitions <= spark.sparkContext.defaultParallelism
        and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions, df.columns[0]) if needs_repartition else df


def compressed_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Write token ids with Re-Pair compression, read them back, and return each document's position and CRC."""
    store = TokenStore.write(
        table(spark, source, "documents"), target_folder(spark, None), end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its component's lowest id (Hamming radius 2)."""
    groups = simhash.near_duplicate_groups(
        table(spark, source, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item with up to 20% of its words edited, and list the matches."""
    leaks = decontamination.find_leaks(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(array_distinct(leaks.item_id))) AS n_items",
        "array_min(leaks.edits) AS fewest_edits",
        "array_join(transform(leaks, x -> concat_ws(':', x.item_id, x.start, x.end, x.edits)), ',') AS leaks",
    )


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train the masked window model on all documents, then score each document."""
    docs = table(spark, source, "documents")
    return MaskedModel.fit(docs).score(docs)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return PII per document: counts and a digest of pattern matches, plus all spans including the tagger's."""
    docs = table(spark, source, "documents")
    detections = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    format_spans_sql = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')".format
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, x -> x.base AND x.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('filter(spans, x -> x.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and summarize each document's removed and kept bytes.

    ``n_later_bytes`` is the number of bytes that would be removed if first occurrences were kept.
    """
    deduplicated = repeats.deduplicate_substrings(
        table(spark, source, "documents"), min_bytes=400, keep_first=False
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_later_bytes",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each document using the base rules and a decision list learned from ``labels``."""
    classified = quality.classify_quality(
        table(spark, source, "documents"), table(spark, source, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% flagged as ``held_out`` from training."""
    docs = table(spark, source, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = language.identify_languages(
        docs, language.LanguageModel.fit(docs.filter(~held_out))
    )
    n_segments = size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens and return each piece's position and CRC."""
    sequences = packing.pack_sequences(
        table(spark, source, "documents"), end_id=1, length=2048
    )
    return with_piece_checksums(sequences).drop("ids")


def with_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their CRC."""
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return packing.explode_pieces(sequences).select(*columns)
