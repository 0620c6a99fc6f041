import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, mutate_text
from tests.llm.test_language import LABELLED_SCHEMA, generate_sentence
from tests.rows import collect_records, collect_tuples, write_rows


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write 60 clean documents plus a case for each of the four filters to drop; return the directory."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, generate_sentence(rng, lang, 200), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    benchmark_text = generate_sentence(rng, "aa")
    rows += [
        (100, "1234 5678", "aa"),
        (101, rows[0][1].replace(" ", "\n"), None),
        (102, mutate_text(rng, rows[1][1], 2), "bb"),
        (
            103,
            f"{generate_sentence(rng, 'aa')} {mutate_text(rng, benchmark_text, 3)}",
            "aa",
        ),
        rows[2],
    ]
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=True)) for row in rows]
    write_rows(data_dir / "documents.parquet", records, LABELLED_SCHEMA)
    benchmark_items = [{"item_id": 1, "text": benchmark_text}]
    write_rows(
        data_dir / "benchmark.parquet", benchmark_items, "item_id INT, text STRING"
    )
    return str(data_dir)


def test_run_packs_only_clean_documents_and_removes_scratch_tables(spark, planted):
    packed_df = corpus_pipeline.run(spark, planted)
    assert sorted(collect_tuples(packed_df.filter("piece = 0"), "doc_id")) == [
        (doc_id,) for doc_id in range(60)
    ]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))


def test_checkpointed_run_resumes_from_failed_stage(
    spark, planted, tmp_path, monkeypatch
):
    def fail_on_write(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id <> 7, 'made-up failure') IS NULL")

    def run_with_failing_stages(*stage_names):
        patched_stages = [
            (name, fail_on_write if name in stage_names else stage)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run_with_checkpoints(spark, planted, str(tmp_path))

    stages = corpus_pipeline.STAGES
    completed_stages = {"language_id", "exact_dedup"}
    with pytest.raises(Exception, match="made-up failure"):
        run_with_failing_stages("near_dedup")
    assert {path.name for path in tmp_path.iterdir()} == completed_stages

    packed_df = run_with_failing_stages(*completed_stages)
    assert sorted(collect_tuples(packed_df.filter("piece = 0"), "doc_id")) == [
        (doc_id,) for doc_id in range(60)
    ]
    assert {path.name for path in tmp_path.iterdir()} == dict(stages).keys()


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, planted):
    rows = collect_tuples(pq.read_table(f"{planted}/documents.parquet"))
    rng = random.Random(2)
    rows += [
        (None, generate_sentence(rng, "aa"), None),
        (5, generate_sentence(rng, "bb"), "bb"),
        (None, None, None),
    ]
    docs_df = create_documents_df(spark, rows, LABELLED_SCHEMA)
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [[100, None], [101, 2], [102], [103]]
    ):
        unmatched_rows = collect_tuples(docs_df)
        docs_df = stage(spark, docs_df, planted).checkpoint()
        for row in collect_tuples(docs_df):
            unmatched_rows.remove(row)
        assert [row[0] for row in unmatched_rows] == expected_dropped_ids
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, planted).filter(
        "piece = 0"
    )
    assert collect_tuples(first_pieces_df, "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


# Output row counts for the 11 edge-case input rows. Packing splits the long text's 200,002 tokens into 196 pieces.
EXPECTED_ROW_COUNTS = {
    "language_id": 7,
    "exact_dedup": 7,
    "near_dedup": 10,
    "decontamination": 11,
}


@pytest.mark.parametrize(
    ("name", "rows_left"), [*EXPECTED_ROW_COUNTS.items(), ("packing", 10 + 196)]
)
def test_stage_handles_edge_cases_long_text_and_empty_input(
    spark, planted, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None) for row in [*EDGE_CASE_ROWS, (1, "long " * 200_000)]]
    assert (
        len(
            collect_records(
                stage(spark, create_documents_df(spark, rows, LABELLED_SCHEMA), planted)
            )
        )
        == rows_left
    )
    assert (
        collect_records(
            stage(spark, create_documents_df(spark, [], LABELLED_SCHEMA), planted)
        )
        == []
    )
