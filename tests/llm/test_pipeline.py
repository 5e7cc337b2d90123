"""End-to-end pipeline tests on a corpus with an injected case for each stage. The email address is synthetic."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm.tasks import materialize_step
from tallyhouse.llm.tokens import ID_TYPE
from tests.compare import make_df, sorted_tuples
from tests.llm.corpus import SYLLABLES, documents, random_text, token_ids

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_source_folder(
    spark, folder, rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    docs = documents(
        spark,
        [(*row, None, row[1] and len(row[1]) or None) for row in rows],
        DOCS_SCHEMA,
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    make_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean_rows += [
        (None, random_text("unnamed", 80), None),
        (99, random_text("long", 20_000), "aa"),
    ]
    benchmark_text = random_text("item", 25)
    embed_in_text = f"{random_text('a', 30)} {{}} {random_text('b', 30)}".format
    dirty_rows = [
        (100, None, "aa"),
        (101, "", None),
        (102, "1 2 3", "bb"),
        (103, clean_rows[0][1].upper(), "aa"),
        clean_rows[1],
        (104, f"{random_text('c', 40)} {benchmark_text}", "aa"),
        (105, embed_in_text("someone@example.com"), "aa"),
    ]
    source = write_source_folder(
        spark, tmp_path, clean_rows + dirty_rows, [(1, benchmark_text)]
    )
    docs = input_df = spark.read.parquet(f"{source}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), retained_rows in zip(
        filters,
        [dirty_rows[3:], dirty_rows[5:], dirty_rows[6:], dirty_rows[6:]],
        strict=True,
    ):
        docs = materialize_step(stage(spark, docs, source))
        assert docs.dtypes == input_df.dtypes
        assert sorted(map(str, docs.toArrow()["doc_id"].to_pylist())) == sorted(
            str(row[0]) for row in clean_rows + retained_rows
        )
    assert docs.filter("n_chars <> length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in sorted_tuples(
        pack(spark, docs, source).select("doc_id", "start", "ids")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(piece, ID_TYPE).tolist()
    assert tokens_by_doc == {
        doc_id: token_ids(text, 1)
        for doc_id, text, *_ in [*clean_rows, (105, embed_in_text("[EMAIL]"))]
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "?", "aa")]], ids=["empty", "nothing kept"]
)
def test_empty_or_fully_filtered_corpus_returns_no_sequences(spark, tmp_path, rows):
    assert (
        sorted_tuples(
            corpus_pipeline.run(spark, write_source_folder(spark, tmp_path, rows, []))
        )
        == []
    )
