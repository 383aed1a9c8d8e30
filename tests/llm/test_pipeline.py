"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import numpy as np
import tokenizers

import corpus_pipeline
from cardscreen.llm.packing import ID_TYPE
from cardscreen.llm.vocabularies import read_vocabulary
from cardscreen.storage.scratch import materialize
from tests.building import make_df, collect_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)

QUESTION = generate_text(100, 30)


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = make_df(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = generate_text(0, 300)
    # Fake password, used only for testing.
    with_secret = f"{generate_text(1, 100)} password=a1b2c3d4e5f6"
    texts = [
        clean,
        "too short",
        clean,
        replace_random_words(clean, 0, 1),
        f"{generate_text(2, 90)} {QUESTION}",
        with_secret,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))

    tokenizer = tokenizers.Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    expected = {0: clean, 5: with_secret.replace("a1b2c3d4e5f6", "[REDACTED]")}
    assert collect_tuples(pieces, "doc_id", "token_ids") == [
        (doc_id, np.array([*tokenizer.encode(text).ids, 2], ID_TYPE).tobytes())
        for doc_id, text in expected.items()
    ]


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_benchmark(spark, tmp_path)
    docs = make_edge_case_documents(spark)
    row_counts = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        row_counts.append(docs.count())
    assert row_counts[:4] == [6, 5, 5, 5]
    assert docs.filter("start = 0").count() == 5


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).isEmpty()
