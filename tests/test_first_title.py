from pyspark.sql import functions as F

from marquee.operators.catalog import first_title_match, title_match


def test_first_title_equals_the_lowest_match(spark):
    titles = [(9, "The Hall"), (4, "the the hall%"), (7, "İstanbul"), (2, None), (3, ""), (5, "a"), (6, "Hall_of Halls")]
    phrases = ["the", "THE HALL", "hall", "%", "_", "a", "l", "ll", "alls", "İst", " ", "", None, "none of them", "the the hall%s", "e h"]
    movies = spark.createDataFrame(titles, "movie_id long, title string")
    requests = spark.createDataFrame(list(enumerate(phrases)), "request_id long, movie_title string")
    lowest = title_match(requests, movies).groupBy("request_id").agg(F.min("movie_id").alias("movie_id")).join(movies, "movie_id")
    expected = sorted(lowest.select("request_id", "movie_id", "title").collect())
    assert len(expected) == 11
    assert sorted(first_title_match(requests, movies).collect()) == expected


def test_popular_phrases_form_no_pairs(spark):
    """30,000 requests for a phrase that 30,000 titles hold would be 900 million pairs."""
    ids = spark.range(1, 30_001, numPartitions=4)
    movies = ids.select(F.col("id").alias("movie_id"), F.concat(F.lit("The Hall "), "id").alias("title"))
    requests = ids.select(F.col("id").alias("request_id"), F.lit("the hall").alias("movie_title"))
    found = first_title_match(requests, movies).groupBy("movie_id", "title").count().collect()
    assert [tuple(r) for r in found] == [(1, "The Hall 1", 30_000)]
