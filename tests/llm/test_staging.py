from kardia.llm.staging import keep_documents, text_key


def test_kept_documents_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, None), (2, "d")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        names = docs.filter("doc_id is null or text = 'a'").select("doc_id", text_key("text").alias("text_key"))
        kept = keep_documents(docs, names)
        found = sorted((str(r.doc_id), str(r.text)) for r in kept.collect())
        assert found == [("1", "a"), ("None", "None"), ("None", "c")]
        plan = keep_documents(docs, names)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
