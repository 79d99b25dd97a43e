"""Test that each pipeline stage removes the documents it targets and preserves clean ones."""

import random

import corpus_pipeline
from cartlens.llm.sentence_pieces import decode
from cartlens.sources.data_folder import table_path
from cartlens.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    generate_toxic_text,
    junk,
    edge_case_rows,
    prose,
)
from tests.support import make_df


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]):
    documents(spark, rows, "quality", "severity", "size", "piece_ids").write.parquet(
        table_path(data_dir, "documents")
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        table_path(data_dir, "labels")
    )
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, vocabulary):
    rng, data_dir = random.Random(1), str(tmp_path)
    clean_ids = range(200)
    junk_ids = range(200, 240)
    toxic_ids = range(240, 300)
    duplicate_ids = range(300, 320)
    texts = [prose(rng, 20_000 if n == 0 else 150) for n in clean_ids]
    texts += [junk(rng, 100) for _ in junk_ids] + [
        generate_toxic_text(rng, 100, 5) for _ in toxic_ids
    ]
    texts += [texts[n % 5] + " Thanks." * (n % 2) for n in duplicate_ids]
    rows = [
        (n, text, ("a", "b", "b", "b", None)[n % 5]) for n, text in enumerate(texts)
    ]
    docs = write_corpus(
        spark,
        data_dir,
        rows + edge_case_rows(),
        [(n, int(n in toxic_ids)) for n in range(1, 300, 2)],
    )

    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.filter("doc_id < 1000").collect()
        )
    assert ids_by_stage["quality"] == [*clean_ids, *toxic_ids, *duplicate_ids]
    assert ids_by_stage["toxicity"] == [*clean_ids, *duplicate_ids]
    assert ids_by_stage["near_duplicates"] == [*clean_ids]
    assert set(ids_by_stage["mixing"]) < set(clean_ids) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    assert ids_by_stage["encoding"] == ids_by_stage["mixing"]
    for row in decode(docs.filter("doc_id < 1000"), vocabulary).collect():
        assert row.decoded == texts[row.doc_id]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
