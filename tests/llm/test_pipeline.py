import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from patronage.llm.queries import read_documents
from patronage.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import get_retained_segments
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.llm.test_packing import assert_manifest_matches_documents


def test_every_stage_takes_effect_on_sample_documents(spark, sample_dir, tokenizer):
    docs_df = read_documents(spark, sample_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            result_df := materialize(stage(spark, docs_df, sample_dir))
        ).dtypes == docs_df.dtypes
        rows, docs_df = result_df.collect(), result_df
        stage_outputs.append({row.doc_id: row.text for row in rows})
    filtered, deduplicated, cleaned = stage_outputs

    assert filtered.items() <= load_sample_texts(sample_dir).items()
    assert len(filtered) > 0.97 * len(load_sample_texts(sample_dir))
    components = brute_force.find_connected_components(
        {doc_id: brute_force.simhash(text) for doc_id, text in filtered.items()}
    )
    assert (
        deduplicated
        == {doc_id: filtered[doc_id] for doc_id in components.values()}
        != filtered
    )
    retained_texts = {
        doc_id: "".join(
            segment.decode(errors="ignore")
            for segment in get_retained_segments(deduplicated[doc_id], spans)
        )
        for doc_id, spans in brute_force.find_duplicate_spans(deduplicated, 100).items()
    }
    assert (
        cleaned
        == {doc_id: text for doc_id, text in retained_texts.items() if text}
        != deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir).collect()
    assert_manifest_matches_documents(pieces, sorted(cleaned.items()), tokenizer, 1024)


def test_handles_edge_case_rows_end_to_end(spark, tmp_path, tokenizer):
    first_text = generate_text(1, 2_000)
    second_text = generate_text(2, 300, "bb")
    long_text = generate_text(3, 30_000, "cc")
    unique_text = generate_text(4, 300, "bb")
    null_id_text = generate_text(5, 100)
    rows = [
        (1, first_text, "aa"),
        (1, first_text, "aa"),
        (2, first_text + " kami", "aa"),
        (3, second_text, "bb"),
        (4, f"{unique_text}<{second_text[:400]}>", None),
        (5, long_text, "cc"),
        (6, None, "aa"),
        (7, "", None),
        (8, "1234 5678", "bb"),
        (None, null_id_text, None),
    ]
    columns = dict(zip(["doc_id", "text", "lang"], zip(*rows)))
    extra_columns = dict.fromkeys(
        ["n_chars", "score", "leader", "removed", "ids"], pa.nulls(10, "int64")
    )
    pq.write_table(pa.table(columns | extra_columns), tmp_path / "documents.parquet")
    expected = [
        (None, null_id_text),
        (1, first_text),
        (3, second_text),
        (4, f"{unique_text}<>"),
        (5, long_text),
    ]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_manifest_matches_documents(pieces, expected, tokenizer, 1024)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, stage):
    assert (
        stage(
            spark,
            add_conflicting_columns(create_documents_df(spark, [], lang=[]), "score"),
            "",
        ).collect()
        == []
    )
