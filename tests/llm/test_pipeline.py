import pytest

import corpus_pipeline
from eventflow.llm import queries


def test_stages_keep_clean_documents_and_one_of_each_group(spark, make_docs, prose):
    clean = ["\n".join(prose(25, 10 * i + j) for j in range(6)) for i in range(8)]
    # The password is made up for this test.
    texts = [*clean, clean[0].upper().lower(), clean[1] + " More.", "menu | home | login | more", None, clean[2] + "\nPassword: hunter22hunter."]
    docs = make_docs(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        docs = after
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(3, 8)) <= set(rows) and not {10, 11} & set(rows)
    assert not any("hunter22" in text for text in rows.values())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == len(rows)


def test_stages_take_an_empty_table(spark, make_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_docs([]), "").count() == 0


@pytest.mark.parametrize("query", ["secret_scan", "document_languages", "quality_report", "toxicity_scores"])
def test_queries_return_every_document(spark, tables_root, query):
    tables = f"{tables_root}/sf0.001"
    got = getattr(queries, query)(spark, tables)
    assert got.select("doc_id").distinct().count() == spark.read.parquet(f"{tables}/documents.parquet").count()
