"""The stages on small tables with odd rows. All texts are made up for this test."""

import corpus_pipeline

GOOD = "the people of the town {} went to the hills by the river and it was a good day for all of them"
BAD = "buy{0}*** now{0}!!! cheap{0}*** click{0}!!! free{0}*** win{0}!!!"


def test_stages(spark, tmp_path):
    good = [(i, GOOD.format(" ".join(f"{w}{i * 7919 % 1000}" for w in "abcdefghijkl")), "x", i) for i in range(60)]
    bad = [(100 + i, BAD.format(i), "x", i) for i in range(60)]
    exam = "what is the name of the long river that runs past the old town"
    odd = [(200, good[3][1], "copy", 1), (3, good[3][1], "x", 3), (201, good[5][1] + " " + exam, "leak", 0), (202, good[7][1][:60] + " token = abcdefghijklmnop1 and more of the same", None, None)]
    documents = spark.createDataFrame(good + bad + odd, "doc_id bigint, text string, score string, hits bigint")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, *_ in good + bad] + [(None, 1, 1), (5, None, 0), (7, 1, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, exam), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    own = list(range(60))
    assert kept["quality"] == sorted([*own, 3, 200, 201, 202])
    assert kept["near_duplicates"] == [*own, 201, 202]
    assert kept["decontamination"] == kept["secrets"] == [*own, 202]
    assert "abcdefghijklmnop1" not in docs.where("doc_id = 202").first().text
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in packed}) == [*own, 202]
    # Nobody has to go back to the documents, and to the secrets in them, for the texts.
    assert sorted((r.doc_id, r.text) for r in packed) == sorted((r.doc_id, r.text) for r in docs.collect())


def test_empty_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id bigint, text string"), ("labels", "doc_id bigint, quality int"), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
