"""Test each pipeline stage on synthetic rows, and the full pipeline on the sample corpus."""

import random

import corpus_pipeline
from reelmart.llm import queries
from reelmart.runtime import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored_rows


def _collect_doc_ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    rng = random.Random(1)
    text = generate_text(rng, 50_000)
    benchmark_text = stored_rows(corpus_dir, "benchmark", "text")[0][0]
    # Synthetic abusive text for the toxicity filter.
    toxic_text = "you stupid idiot, you worthless clown, you pathetic loser"
    rows = [
        (1, text),
        (2, text),
        (3, f"{text} edited"),
        (4, f"{generate_text(rng, 50)} {benchmark_text}"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *rows, (5, toxic_text)])
    columns, dropped_ids = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        assert stage(spark, docs_df.limit(0), corpus_dir).count() == 0
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        dropped_ids.append(_collect_doc_ids(docs_df) - _collect_doc_ids(filtered_df))
        docs_df = filtered_df
    assert dropped_ids == [{5}, {2, 900, 901, None}, {3}, {4}, set()]
    assert docs_df.filter("doc_id = 904").count() == 1


def test_packed_output_excludes_toxic_duplicate_and_contaminated_documents(
    spark, corpus_dir
):
    packed_ids = _collect_doc_ids(corpus_pipeline.run(spark, corpus_dir))
    toxic_ids = _collect_doc_ids(
        queries.read_table(spark, corpus_dir, "labels").filter("toxic = 1")
    )
    contaminated_ids = _collect_doc_ids(
        queries.benchmark_decontamination(spark, corpus_dir).filter("contaminated")
    )
    texts_by_id = dict(stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert (
        len({texts_by_id[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts_by_id)
    )
    assert len(packed_ids & toxic_ids) <= 0.1 * len(toxic_ids)
    assert not packed_ids & contaminated_ids
