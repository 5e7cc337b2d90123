"""Helpers for building small test corpora. All text is synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import make_df

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po an el".split(),
    "bb": "sch ung ver ber ein tz ach ö an el".split(),
    "cc": "eau que oi ment é ç ille our an el".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row found leaks spans content fingerprint leader start part counts scores ids label a.b".split()


def random_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and long texts, mixed whitespace, null IDs, and duplicate IDs and rows."""
    duplicate_row = (7, random_text("twice", 150))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "x"),
        (
            5,
            "İSTANBUL ß 東京タワー 🛒 a  b \u0085\n\n  it's <|endoftext|> \x00\x1c end ",
        ),
        (6, random_text("long", 90_000)),
        duplicate_row,
        duplicate_row,
        (8, random_text("one", 40)),
        (8, random_text("other", 40)),
        (None, random_text("unnamed", 60)),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3, "text")
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def fail_first_attempt(docs: DataFrame) -> DataFrame:
    """Pass through IDs and texts, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return docs.select("doc_id", "text").mapInArrow(
        yield_then_fail, "doc_id bigint, text string"
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def token_ids(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]
