import hashlib

import pytest

import corpus_pipeline
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import to_sorted_tuples, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_TEXT = generate_text(7_000, 15)
CLEAN_DOCS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(["en", "de"] * 150)
]
LONG_DOC = (300, generate_text(300, 30_000), None)
NULL_ID_DOC = (None, generate_text(301, 60), "en")

# Rows each filter stage must drop. The toxic words are synthetic.
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} zork blarg {generate_text(-n, 30)} zork", "en")
    for n in range(400, 440)
]
DOCS_WITHOUT_WORDS = [(500, None, "en"), (501, "", None), (502, "404 !!!", "de")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (600, CLEAN_DOCS[2][1].upper(), "en"),
    (601, f"{LONG_DOC[1]} th", "en"),
]
CONTAMINATED_DOCS = [(700, f"{generate_text(700, 60)} {BENCHMARK_TEXT}", "en")]


def write_corpus(spark, corpus_dir, rows):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in rows]
    tables = {
        "documents": with_conflicting_columns(
            create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_TEXT)] if rows else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    groups = [
        TOXIC_DOCS,
        DOCS_WITHOUT_WORDS,
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
        [*CLEAN_DOCS, LONG_DOC, NULL_ID_DOC],
    ]
    docs_df = write_corpus(spark, tmp_path, sum(groups, []))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filters, 1):
        filtered_df = stage(spark, docs_df, str(tmp_path)).checkpoint()
        assert filtered_df.columns == docs_df.columns
        rows = filtered_df.select("doc_id", "text", "lang").collect()
        assert to_sorted_tuples(rows) == to_sorted_tuples(
            sum(groups[stage_number:], [])
        ), name
        docs_df = filtered_df
    encoded_df = encode(spark, docs_df, str(tmp_path)).filter(
        "n_tokens = size(token_ids)"
    )
    assert to_sorted_tuples(
        encoded_df.select("doc_id", "decoded_sha256").collect()
    ) == to_sorted_tuples(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in groups[-1]
    )


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:40]], ids=["empty", "clean"])
def test_pipeline_keeps_all_clean_documents(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in encoded_df.collect()) == [
        row[0] for row in rows
    ]
