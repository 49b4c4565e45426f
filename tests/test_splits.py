"""Positions and splitters: exact arithmetic, independence from
partitioning, and agreement of the two ways of numbering rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from culprit.operators import splits
from culprit.operators.minimize import EqualSplit, RoundRobinSplit, WeightedSplit


def test_positions_are_dense_and_ordered(spark, tmp_path):
    df = spark.range(0, 50000).select((F.col("id") * 7919 % 100003).alias("row_id"))
    expected = df.withColumn("e", F.row_number().over(Window.orderBy("row_id")) - 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lazy = splits.with_position(df.repartition(7))
        stored = splits.write_positioned(df.repartition(5), ["row_id"], str(tmp_path / "p"))
        assert len(stored.inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for got in (lazy, stored):
        bad = got.join(expected, "row_id").where(F.col("pos") != F.col("e")).count()
        assert bad == 0 and got.count() == 50000


def test_positions_are_dense_beyond_what_range_sampling_sees(spark):
    df = spark.range(0, 300000, 1, 6).select((F.col("id") * 7919 % 1000003).alias("row_id"), F.lit("x").alias("other"))
    got = splits.with_position(df)
    stats = got.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(stats) == (300000, 0, 299999)
    after = got.select("row_id", (F.col("pos") + 1).alias("pos")).withColumnRenamed("row_id", "before")
    assert got.join(after, "pos").where("before >= row_id").count() == 0


def test_files_are_taken_in_the_writers_order():
    files = ["part-100000-a.parquet", "part-99999-a.parquet", "part-00002-a.parquet"]
    assert sorted(files, key=splits._part_number) == files[::-1]


def test_equal_chunks_differ_by_at_most_one():
    for size in range(1, 40):
        for n in range(1, size + 1):
            b = EqualSplit().bounds(size, n)
            sizes = [hi - lo for lo, hi in b]
            assert sum(sizes) == size and max(sizes) - min(sizes) <= 1
            assert all(b[i][1] == b[i + 1][0] for i in range(n - 1))


def test_ten_rows_in_ten_chunks_are_single_rows():
    assert EqualSplit().bounds(10, 10) == [(i, i + 1) for i in range(10)]


def test_weighted_bounds_are_half_open():
    # Weights 1, 2, 5 over 8 rows: 1, 2 and 5 rows.
    assert WeightedSplit([1, 2, 5]).bounds(8, 3) == [(0, 1), (1, 3), (3, 8)]
    b, total = splits.cumulative_bounds([0.1, 0.2, 0.7])
    assert total == 10 and b == [0, 1, 3, 10]


def test_round_robin_sizes():
    assert RoundRobinSplit().sizes(10, 3) == [4, 3, 3]


def test_column_splitters_match_arithmetic(spark):
    df = spark.range(0, 23).select(F.col("id").alias("pos"), F.col("id").alias("row_id"))
    eq = splits.split_equal(df, 4, 23).collect()
    assert all(r["chunk"] == r["pos"] * 4 // 23 for r in eq)
    wt = splits.split_weighted(df, [1, 2, 5], 23).collect()
    bounds = [0, 1, 3, 8]
    for r in wt:
        c = r["chunk"]
        assert bounds[c] * 23 <= r["pos"] * 8 < bounds[c + 1] * 23
