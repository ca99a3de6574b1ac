from marquee.streaming import landed_stream


def test_stream_reads_files_and_folders_of_part_files(spark, tmp_path):
    for number, name in enumerate(["pages_1.parquet", "pages_2.parquet", "other.parquet"]):
        spark.range(number * 10, number * 10 + 10).repartition(2).write.parquet(str(tmp_path / "landing" / name))
    single = spark.range(100, 105).toPandas()
    single.to_parquet(tmp_path / "landing" / "pages_3.parquet")
    (landed_stream(spark, str(tmp_path / "landing"), "pages").writeStream.format("parquet")
     .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
     .start(str(tmp_path / "out")).awaitTermination())
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [*range(20), *range(100, 105)]
