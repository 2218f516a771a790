"""The whole pipeline over small invented tables with missing and repeated ids and columns that clash with inner names."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, slot string, place string, _row_sha string, row string, sha string"


def write(spark, folder, docs):
    rows = [(n, t, "en", s, 1, "a", "b", "c", "d", "e") for n, t, s in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int("grumbwock" in (t or ""))) for n, t, _ in docs if n is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_one_document_of_each_kind(spark, scratch):
    """Invented words; every tenth document holds a made-up insult."""
    word = lambda n, k: "".join("aeioulnrst"[(n * 7919 + k * 104729) // 10**p % 10] for p in range(6))
    text = lambda n: " ".join(word(n, k) for k in range(25))
    docs = [(n, text(n) + (f" {word(n, 99)} grumbwock" if n % 10 == 0 else ""), f"s{n % 3}") for n in range(400)]
    clean = [d for d in docs if d[0] % 10]
    odd = [(None, text(1000 + n), None) for n in range(5)] + [(None, text(1000), None), clean[0], clean[0], (900, clean[1][1].upper(), "s1")]
    folder = write(spark, scratch, docs + odd)
    found = corpus_pipeline.run(spark, folder)
    rows = found.collect()
    assert found.columns == ["doc_id", "ids", "n_tokens", "restored", "slot", "place"]
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted(n for n, _, _ in clean)
    assert sum(r.doc_id is None for r in rows) == 5 and all(r.restored for r in rows)


def test_stages_keep_the_columns(spark, scratch):
    docs = spark.read.parquet(f"{write(spark, scratch, [(1, 'a b c', None), (2, None, 's'), (None, '', 's')])}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [])).collect() == []


