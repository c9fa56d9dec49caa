"""Tests for the corpus pipeline, using synthetic documents with injected toxic terms and duplicates."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from staylift.session import create_local_df
from tests.llm.support import make_documents_df, generate_random_words
from tests.support import collect_sorted_rows


def run_pipeline_stages(spark, folder, rows, labels):
    docs_df = make_documents_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("bigint")}
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_dfs = [
        spark.read.parquet(str(folder / f"out/{name}.parquet"))
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return (
        *(
            collect_sorted_rows(stage_df.select("doc_id", "text", "n_chars"))
            for stage_df in stage_dfs
        ),
        packed_df,
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = [" ".join(generate_random_words(rng, 40)) for _ in range(40)]
    toxic_rows = [
        (doc_id, " ".join([*generate_random_words(rng, 20), "zyxq"]))
        for doc_id in range(40, 50)
    ]
    rewrapped_text = "\n".join(clean_texts[2].split(" ", 20))
    injected_rows = [
        (50, clean_texts[0]),
        (51, f"my own line\n{clean_texts[1]}."),
        (52, rewrapped_text),
    ]
    injected_rows.append((53, " ".join(generate_random_words(rng, 9000))))
    edge_case_rows = [
        (60, None),
        (61, ""),
        (62, "said twice"),
        (62, "said twice"),
        (None, "has no id"),
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(10, 48)]
    non_toxic, line_deduped, near_deduped, packed_df = run_pipeline_stages(
        spark,
        tmp_path,
        [*enumerate(clean_texts), *toxic_rows, *injected_rows, *edge_case_rows],
        labels,
    )

    assert [doc_id for doc_id, *_ in non_toxic] == [
        *range(40),
        50,
        51,
        52,
        53,
        60,
        61,
        62,
        62,
        None,
    ]
    assert [doc_id for doc_id, *_ in line_deduped] == [
        *range(40),
        51,
        52,
        53,
        60,
        61,
        62,
        62,
        None,
    ]
    assert line_deduped[:41] == [
        (doc_id, text, len(text))
        for doc_id, text in [*enumerate(clean_texts), (51, "my own line")]
    ]
    assert [doc_id for doc_id, *_ in near_deduped] == [*range(40), 51, 53, 60, 62, None]
    completeness_df = packed_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert collect_sorted_rows(completeness_df) == [
        (doc_id, True) for doc_id, *_ in near_deduped
    ]


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    *stage_outputs, packed_df = run_pipeline_stages(spark, tmp_path, [], [])
    assert stage_outputs == [[], [], []] and packed_df.isEmpty()
