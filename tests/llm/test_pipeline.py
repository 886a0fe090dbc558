"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from surveyspark.llm.storage import stored


def test_one_copy_stays_when_the_scan_is_split_anew(spark):
    texts = [f"text {i // 2} " + " ".join(f"w{i // 2 * 31 + j}" for j in range(20)) for i in range(60)]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12), "docs")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1g")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = corpus_pipeline.keep_one_copy(spark, docs, "")
        spark.conf.set(setting, "1k")
        spark.conf.set("spark.sql.files.minPartitionNum", "12")
        assert sorted(r.text for r in kept.collect()) == sorted(set(texts))
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def tables(spark, folder, texts, labels):
    spark.createDataFrame([(i, t, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages_without_labels(spark, tmp_path):
    texts = [" ".join(f"word{i * 30 + j}" for j in range(30)) for i in range(20)]
    shared = "a line of more than one hundred bytes that stands in two otherwise different documents, word for word, twice"
    rows = texts + [texts[4], None, "", f"first {shared}", f"second one {shared}"]
    found = corpus_pipeline.run(spark, tables(spark, tmp_path, rows, [])).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    written = {r.doc_id: library.decode(r.ids) for r in found}
    # The two sources differ in size and weight, so documents of the lighter one may be left out; none is altered.
    assert len(written) > 10 and not {4, 20} <= written.keys()
    for doc_id, text in written.items():
        assert text == (rows[doc_id] or "") or (doc_id == 24 and text.strip() == "second one")
    assert all(r.n_tokens == len(r.ids) for r in found)


def test_toxic_documents_go_and_wordless_ones_stay(spark, tmp_path):
    # Insults and neutral sentences made up for the test; most labelled documents are toxic.
    texts = [f"you {'stupid worthless' if i % 3 else 'kind helpful'} person number w{i} met x{i * 7} and y{i * 13}"
             for i in range(300)] + ["", None, " \n"]
    folder = tables(spark, tmp_path, texts, [(i, 1, int(i % 3 > 0)) for i in range(300)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()}
    assert kept == {i for i in range(300) if i % 3 == 0} | {300, 301, 302}


def test_cut_texts_take_one_python_step_per_task(spark, tmp_path, capsys):
    # Made-up texts that share a passage which ends within a two-byte character.
    shared = "x" * 60 + " a passage of over one hundred bytes before different accented letters: "
    folder = tables(spark, tmp_path, [f"{shared}é one", f"{shared}è two"], [])
    cut = corpus_pipeline.cut_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r.doc_id: r.text for r in cut.collect()} == {0: f"{shared}é one", 1: " two"}
    capsys.readouterr()
    cut.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_sources_are_mixed_and_texts_keep_their_columns(spark, tmp_path):
    folder = tables(spark, tmp_path, [f"some words of document {i}" for i in range(200)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    taken = corpus_pipeline.mix_sources(spark, docs, folder).groupBy("source").count().collect()
    assert {r["source"] for r in taken} == {"s0", "s1"}
