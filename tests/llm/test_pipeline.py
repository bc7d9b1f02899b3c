"""The corpus pipeline on a small made-up corpus."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    passage = items.first().text
    clean = "Unlike any other text here, this one stays as it is from the first stage to the last."
    # Made-up rows: a passage of the benchmark, a copy, an address and texts without letters.
    more = spark.createDataFrame(
        [(10**6, clean), (10**6 + 1, clean + " "), (10**6 + 2, "12 !"), (10**6 + 3, None),
         (10**6 + 4, "before " * 50 + passage + " after" * 50), (10**6 + 5, "write to a.b@example.com today")],
        "doc_id long, text string").withColumns(
            {"lang": F.lit("en"), "source": F.lit("x"), "n_chars": F.char_length("text").cast("long")})
    docs.unionByName(more).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert out[10**6].text == clean and not {10**6 + 1, 10**6 + 2, 10**6 + 3} & out.keys()
    rest = out[10**6 + 4].text.replace(".", " ").split()
    assert rest == ["before"] * 50 + ["after"] * 50
    assert out[10**6 + 5].text == "write to <email> today"
    assert all(r.n_chars == len(r.text) and len(r.ids) >= 8 for r in out.values())
    assert len(out) > 0.6 * docs.count()


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "A text."), (2, "漢字"), (3, "12 !"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.lit(1)})
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_different_texts_that_share_an_id_stay(spark):
    rows = [(1, "one text of its own"), (5, "one text of its own"), (5, "another text under that id"),
            (5, "another text under that id"), (7, "a third text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("x"), "n_chars": F.lit(1)})
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "no id"), (1, "one text of its own"), (5, "another text under that id"), (7, "a third text")]
