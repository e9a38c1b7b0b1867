from pyspark.sql.functions import col, floor

from tillhouse.sources.folders import is_clustered


def test_is_clustered_only_if_writing_without_shuffle_produces_few_files(spark):
    df = spark.range(0, 200_000, 1, 20)
    id_col = col("id")
    assert is_clustered(df, floor(id_col / 4000))
    assert not is_clustered(df, id_col % 50)
    assert not is_clustered(df.filter("id % 1000 = 0"), floor(id_col / 4000))
    assert is_clustered(df.limit(0), id_col)
