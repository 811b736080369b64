import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import SYLLABLES, prose
from tests.support import assert_same_rows

TEXT_COLUMNS = ["text", "lang", "kept", "score", "document"]
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(TEXT_COLUMNS, pa.string())
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def document(doc_id, text, lang=None):
    return dict.fromkeys(DOCUMENTS_SCHEMA.names, "mine") | {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
    }


@pytest.fixture
def run_on(spark, tables, workspace):
    def run_pipeline(documents, trusted):
        labels = [
            {"doc_id": row["doc_id"], "quality": 1, "toxic": 0} for row in trusted
        ]
        tables.add("documents", pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA))
        tables.add("labels", pa.Table.from_pylist(labels, LABELS_SCHEMA))
        return corpus_pipeline.run(spark, tables.dir, workspace.path)

    return run_pipeline


def test_each_stage_drops_only_expected_documents(spark, run_on, workspace):
    clean = [
        document(n, prose(n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    clean += [document(500, prose(500, 9000)), document(501, prose(501, 200), "de")]
    # Synthetic low-quality documents.
    low_quality = [
        document(600 + n, prose(n, 200).replace(" ", " $$$ ## ")) for n in range(20)
    ]
    low_quality += [
        document(700, None),
        document(701, ""),
        document(702, "too short", "en"),
    ]
    digits_only = [document(800, " ".join(map(str, range(100))), "en")]
    duplicates = [
        clean[0],
        clean[4] | {"doc_id": 900},
        document(901, clean[2]["text"] + " ri"),
    ]
    duplicates += [clean[1] | {"doc_id": 1000 + n} for n in range(100)]

    packed_df = run_on(
        clean + low_quality + digits_only + duplicates, trusted=clean[::2] + digits_only
    )
    expected_by_stage = [clean + digits_only + duplicates, clean + duplicates, clean]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        assert_same_rows(
            spark.read.parquet(workspace.path_of(f"export/{name}")), expected
        )
    assert {row.doc_id for row in packed_df.collect()} == {
        row["doc_id"] for row in clean
    }


def test_stage_output_is_plain_parquet_and_overwritten_on_rerun(
    spark, run_on, workspace, monkeypatch
):
    for doc_id in (1, 2):
        stages = [("one", lambda spark, docs, _: docs.filter(docs.doc_id == doc_id))]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        run_on([document(doc_id, "text")], [])
        exported_df = spark.read.parquet(workspace.path_of("export/one"))
        assert_same_rows(exported_df, [document(doc_id, "text")])


def test_handles_empty_input(run_on):
    assert run_on([], []).collect() == []
