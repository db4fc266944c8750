import os

from kardia.llm import stages
from tests.llm.helpers import DOCS, documents, odd_documents, sentences


def ids(df):
    return sorted(str(r.doc_id) for r in df.collect())


def test_copies_go_and_one_of_each_group_stays(spark):
    base = sentences(3, 4, words=120)
    near = base[0].replace("w", "v", 1)
    docs = documents(spark, [*base, base[1], "  " + base[2], near])
    assert ids(stages.drop_exact_copies(spark, docs, "")) == ["1", "2", "4", "6", "7"]
    kept = stages.drop_near_copies(spark, docs, "")
    assert ids(kept) == ["1", "2", "3", "4"]
    assert kept.columns == docs.columns


def test_odd_rows_pass_through_every_stage(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = odd_documents(spark)
    assert ids(stages.drop_exact_copies(spark, docs, data)) == ["-5", "10", "10", "11", "9", "None"]
    # Two different texts have the id 10, and both stay.
    assert ids(stages.drop_near_copies(spark, docs, data)) == ["-5", "10", "10", "11", "7", "8", "9", "None", "None"]
    assert ids(stages.drop_benchmark_passages(spark, docs, data)) == ids(docs)
    for stage in (stages.keep_good_texts, stages.drop_benchmark_passages, stages.drop_exact_copies):
        out = stage(spark, docs.limit(0), data)
        assert out.columns == docs.columns and out.count() == 0


def test_documents_with_benchmark_items_go_and_clean_ones_stay(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = spark.read.parquet(f"{data}/benchmark.parquet").first().text
    docs = spark.createDataFrame([(1, f"before {item} after", "en", "a", 1), (2, "a clean text", "en", "a", 1)], DOCS)
    assert ids(stages.drop_benchmark_passages(spark, docs, data)) == ["2"]
