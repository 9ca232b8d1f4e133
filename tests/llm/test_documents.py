from pyspark.sql.functions import xxhash64

from riskloom.llm.documents import bloom_prefilter


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(105_000).withColumn("hash", xxhash64("id"))
    filtered_df = bloom_prefilter(df, df.where("id < 5000"), "hash", cells=1000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 5000 and false_positives < 1500
