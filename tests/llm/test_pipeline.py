"""The documents, including their toxic content, are synthetic test data."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, random_words, text
from tests.support import collect_sorted_rows
from tripmill.sources.datasets import create_literal_df
from tripmill.sources.scratch import stash

BENCHMARK_ITEM = random_words("item", 30)


def write_tables(spark, data_dir, docs, labels):
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, source string, score int, kept int",
        ),
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": ([(1, text(BENCHMARK_ITEM))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = dict(
        enumerate(
            [
                *(text(random_words(doc_id, 80)) for doc_id in range(100)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    toxic = {
        doc_id: text(random_words(doc_id, 80), ["you", "vermin"])
        for doc_id in range(200, 230)
    }
    duplicates = {300: clean[1], 301: text(replace_words(random_words(2, 80), 40))}
    contaminated = {400: text(random_words(400, 80), BENCHMARK_ITEM)}
    texts = [*(clean | toxic | duplicates | contaminated).items(), (5, clean[5])]
    rows = [
        (doc_id, content, "big" if doc_id % 10 else None, 1, None)
        for doc_id, content in texts
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(90), *range(200, 225)]
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs, ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", "score", "kept"]
        docs = stash(stage(spark, docs, data_dir))
        ids.append([doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")])
    assert ids[:3] == [
        sorted([5, *clean, *duplicates, *contaminated]),
        [*clean, *contaminated],
        [*clean],
    ]
    assert (
        ids[3] == ids[4]
        and set(ids[3]) < clean.keys()
        and max(Counter(ids[3]).values()) > 1
    )
    assert len(set(collect_sorted_rows(docs, "shard", "slot"))) == len(ids[4])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.isEmpty()
