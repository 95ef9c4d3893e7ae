import random

import corpus_pipeline
from readmeter.sources.scratch import materialise
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, docs_df, benchmark_rows):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    original = random_text(rng, 10_000)
    repeated = random_text(rng, 10_000)
    clean = [
        (1, original, "aa", "a", 1),
        (2, repeated, None, "b", None),
        (None, random_text(rng, 70_000), "aa", None, 3),
    ]
    low_quality = [
        (3, None, "aa", "a", 0),
        (4, "", None, None, 0),
        (5, "1 2 3", "aa", "a", 5),
    ]
    duplicates = [(6, apply_random_edits(rng, original, 30), "aa", "b", 1), clean[1]]
    contaminated = [(7, f"{random_text(rng, 200)} {benchmark_text}", "aa", "a", 1)]
    docs_df = with_conflicting_columns(
        table(spark, clean + low_quality + duplicates + contaminated, DOCUMENT_SCHEMA),
        "_key",
        "words",
    )
    write_tables(spark, tmp_path, docs_df, [(0, benchmark_text)])

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialise(stage(spark, outputs[-1], str(tmp_path))))
    _, filtered_df, deduplicated_df, decontaminated_df, mixed_df, manifest_df = outputs
    for output_df, rows in (
        (filtered_df, clean + duplicates + contaminated),
        (deduplicated_df, clean + contaminated),
        (decontaminated_df, clean),
    ):
        assert_rows(output_df, [(*row, "extra", "extra") for row in rows])
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.filter("source IS NOT NULL").select("doc_id"), [(1,), (2,)] * 3
    )
    assert_rows(manifest_df.select("doc_id"), mixed_df.select("doc_id"))
    spans = sorted(collect_rows(manifest_df.select("start", "n_tokens")))
    assert [start for start, _ in spans] == [
        0,
        *(start + length for start, length in spans[:-1]),
    ]


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    write_tables(spark, tmp_path, table(spark, [], DOCUMENT_SCHEMA), [])
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert manifest_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_rows(manifest_df, [])
