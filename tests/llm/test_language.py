"""Accuracy on documents that were not learned from, and what odd texts give."""

from ticketyard.llm.language import UNKNOWN, document_languages, predict, train

from .conftest import ODD_TEXTS


def test_held_out_accuracy(spark, medium_dir):
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, medium_dir).join(truth, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_odd_texts(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, "123 ?"])], "doc_id long, text string, score string")
    model = train(["the cat and the dog", "le chat et le chien"] * 20, ["en", "fr"] * 20)
    out = {r["doc_id"]: r["_language"] for r in predict(docs, model).collect()}
    for i, t in enumerate([*ODD_TEXTS, "123 ?"]):
        assert (out[i]["lang_pred"] == UNKNOWN) == (not any(map(str.isalpha, t or ""))), t
    assert {r["_language"]["lang_pred"] for r in predict(docs, train([], [])).collect()} == {UNKNOWN}
    docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_languages(spark, str(tmp_path)).count() == 0
