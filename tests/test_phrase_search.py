import random
import re

from pyspark.sql import functions as F

from civicflow.operators.phrase_search import phrase_candidates, phrase_mentions, plain


def mentioned(spark, texts, phrases):
    t = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", plain(F.col("text")).alias("text"))
    p = spark.createDataFrame([(x,) for x in phrases], "phrase string").select(plain(F.col("phrase")).alias("phrase"))
    return sorted(map(tuple, phrase_mentions(t, p, "id").collect()))


def test_thousands_of_phrases_equal_brute_force(spark):
    rnd = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["the"] * 40
    phrases = {" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 3))) for _ in range(5000)}
    texts = [rnd.choice([" ", ", "]).join(rnd.choices(vocabulary, k=rnd.randint(0, 30))) for _ in range(150)]
    patterns = {p: re.compile(rf"(?<!\w){re.escape(p)}(?!\w)") for p in phrases}
    want = sorted((i, p) for p, pattern in patterns.items() for i, t in enumerate(texts) if pattern.search(t))
    assert mentioned(spark, texts, phrases) == want


def test_borders_case_white_space_and_odd_phrases(spark):
    texts = ["Ann \n Lee!", "Joann Lee", "ann lee_", "say a\\E.b (now)", None, "", "ééann lee", "wow!!!"]
    got = mentioned(spark, texts, ["ANN  lee", "a\\E.b", "a\\E.", "(now", "!!!", "", None, "Lee", "lee"])
    assert got == [(0, "ann lee"), (0, "lee"), (1, "lee"), (3, "(now"), (3, "a\\e.b"), (6, "lee")]


def test_texts_with_one_word_of_a_name_are_not_compared_with_it(spark):
    texts = spark.createDataFrame([(1, "lee met ann"), (2, "so ann lee left"), (3, "ann"), (4, "lee")], "id int, text string")
    phrases = spark.createDataFrame([("ann lee",), ("left",)], "phrase string")
    assert sorted(map(tuple, phrase_candidates(texts, phrases, "id").collect())) == [(2, "ann lee"), (2, "left")]
