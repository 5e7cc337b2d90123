"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source directory. All stages but the last preserve
the input columns. Each stage's output is materialized to the shared directory and read back, so losing an executor
only requires recomputing its share of one stage.

The first stage drops null and empty texts and texts without letters, and the second drops duplicate rows. Null ids
pass through, and empty input gives empty output. See each operator's docstring for how it handles such rows when
called directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import decontamination, language, packing, personal_data, simhash
from tallyhouse.llm.queries import table, with_piece_checksums
from tallyhouse.llm.tasks import materialize_step


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and keep documents that are mostly in a known language."""
    return language.filter_known_languages(docs, language.LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id of each cluster linked by a Hamming distance of at most 2."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or lightly edited."""
    return decontamination.drop_contaminated_docs(
        docs, table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and keys) with placeholders and recompute ``n_chars`` if present."""
    tagger = personal_data.fit_tagger(docs)
    masked = personal_data.redact_personal_data(docs, tagger)
    return (
        masked.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into 2048-token sequences, returning one row per piece with its document, position and ids."""
    return with_piece_checksums(packing.pack_sequences(docs, end_id=1, length=2048))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs
