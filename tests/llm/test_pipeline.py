import corpus_pipeline as p


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(p.STAGES):
        out = stage(spark, docs, root)
        if i < len(p.STAGES) - 1:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[4] >= counts[3]
    assert p.run(spark, root).count() == counts[-1]
