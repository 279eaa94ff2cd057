"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparison import sorted_rows, sorted_values
from tests.llm.corpus import index_by_id, replace_random_words, random_text
from tickloom.llm.queries import DOCUMENTS_SCHEMA
from tickloom.session import create_small_dataframe
from tickloom.sources.warehouse import Warehouse


def test_stages_consume_previous_output_and_rerun_skips_completed_stages(
    spark, tmp_path
):
    clean_texts = {doc_id: random_text(doc_id, 150) for doc_id in range(100)}
    footer = random_text(500, 12)
    texts = {
        doc_id: f"{text}\n{footer}" if doc_id < 10 else text
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        100: None,
        101: "too short",
        102: "buy now " * 90,
        103: clean_texts[20],
        104: replace_random_words(clean_texts[21], 1, 2),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id % 9 else None,
            "source": f"src{doc_id % 2}",
            "kept": "own",
        }
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    warehouse = Warehouse.at(spark, str(tmp_path / "out"))
    filtered, line_deduped, doc_deduped, mixed = (
        warehouse.read(name) for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    )
    assert all(
        stage_df.columns == corpus_pipeline.COLUMNS
        for stage_df in (filtered, line_deduped, doc_deduped, mixed)
    )
    assert sorted_values(filtered, "doc_id") == [*clean_texts, 103, 104]
    expected = clean_texts | {doc_id: texts[doc_id] for doc_id in (9, 103, 104)}
    assert sorted_rows(line_deduped, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert sorted_values(doc_deduped, "doc_id") == list(clean_texts)
    assert 80 <= len(index_by_id(mixed)) <= 84
    assert set(sorted_values(packed, "doc_id")) == set(index_by_id(mixed))

    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).inputFiles()
        == packed.inputFiles()
    )


def test_handles_empty_input(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
