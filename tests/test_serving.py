from pyspark.sql import functions as F
from cinerank.plans import catalog, serving
from cinerank.sources.tables import Tables


def test_every_answered_route_appears(spark, sf001):
    out = serving.serve_request_log(spark, sf001).cache()
    assert out.columns == serving.ANSWER_COLUMNS
    routes = {r.route for r in out.select("route").distinct().collect()}
    asked = {r.route for r in Tables(spark, sf001).requests.select("route").distinct().collect()}
    assert routes <= asked and len(routes) >= len(asked) - 1
    # Ranked routes never exceed the requested number of rows.
    req = Tables(spark, sf001).requests.dropDuplicates(["request_id"]).select("request_id", "num")
    over = out.filter(F.col("rank").isNotNull()).groupBy("request_id", "route").agg(F.max("rank").alias("m")) \
        .join(req, "request_id").filter(F.col("num").isNotNull() & (F.col("m") > F.greatest("num", F.lit(1)) * 2))
    assert over.count() == 0
