from civicflow.operators.membership import likely_among, not_among


def test_rows_among_keys_stay_and_few_others_pass(spark):
    rows = spark.range(-500, 20_000).selectExpr("id", "if(id % 7 = 0, null, string(id)) AS name")
    keys = rows.where("id % 10 = 0")
    wanted = {r.id for r in keys.collect()}
    kept = [r.id for r in likely_among(rows, keys, ["id", "name"]).collect()]
    assert wanted <= set(kept) and len(kept) == len(set(kept)) < len(wanted) + 100


def test_not_among_equals_an_anti_join(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "c"), (3, "d")], "k int, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert sorted(map(str, not_among(rows, keys, ["k"]).collect())) == sorted(map(str, rows.join(keys, "k", "left_anti").collect()))
    assert not_among(rows, keys.where("false"), ["k"]).count() == 5
