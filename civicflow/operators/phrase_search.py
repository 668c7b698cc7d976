"""Find which of very many phrases each text mentions.

Testing every text for every phrase costs texts times phrases. Here each
phrase waits for its rarest pair of neighbouring words, so a text is compared
only with phrases whose rarest pair it has, and then checked for the phrase
itself. Phrases of one word wait for that word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.membership import likely_among
from civicflow.session import run_dir

SPACES = r"[\s\x{85}\p{Z}]+"
_LETTER = r"\p{L}\p{Nd}_"


def plain(text: Column) -> Column:
    """Lower-cased text in which every run of white space is one space, without outer ones."""
    return F.lower(F.trim(F.regexp_replace(text, SPACES, " ")))


def _pairs(text: Column) -> Column:
    """Each word with the next one, which is empty after the last. Single other characters count as words."""
    words = F.regexp_extract_all(text, F.lit(f"[{_LETTER}]+|[^{_LETTER} ]"), F.lit(0))
    # The words are bound to a variable, so that they are taken from the text only once.
    return F.transform(F.array(words), lambda w: F.zip_with(
        w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.struct(a.alias("word"), F.coalesce(b, F.lit("")).alias("next"))
    ))[0]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def phrase_candidates(texts: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """``(key, phrase)`` for each text and each distinct phrase whose rarest pair of words it has."""
    pairs = phrases.where("phrase != ''").select("phrase").distinct().select("phrase", _pairs(F.col("phrase")).alias("pairs"))
    # The last word has no next one in the phrase, but may have one in a text.
    parts = _written(
        pairs.select("phrase", F.explode(F.expr("if(size(pairs) > 1, slice(pairs, 1, size(pairs) - 1), pairs)")).alias("pair"))
        .select("phrase", "pair.word", "pair.next").distinct(),
        "phrase-parts",
    )
    of_text = F.transform(F.array(_pairs(F.col("text"))), lambda p: F.array_distinct(F.concat(
        p, F.transform(p, lambda x: F.struct(x["word"].alias("word"), F.lit("").alias("next")))
    )))[0]
    found = texts.select(key, F.explode(of_text).alias("pair")).select(key, "pair.word", "pair.next")
    found = _written(likely_among(found, parts, ["word", "next"]), "phrase-words")

    frequency = found.groupBy("word", "next").agg(F.count(F.lit(1)).alias("n"))
    rarest = parts.join(frequency, ["word", "next"], "left").groupBy("phrase").agg(
        F.min_by(F.struct("word", "next"), F.struct(F.coalesce("n", F.lit(0)), "word", "next")).alias("pair")
    ).select("phrase", "pair.word", "pair.next")
    return found.join(rarest, ["word", "next"]).select(key, "phrase")


def phrase_mentions(texts: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """``(key, phrase)`` for each text and each distinct phrase that it mentions.

    ``texts`` has the columns ``key`` and ``text``, and ``phrases`` has
    ``phrase``; both texts and phrases went through :func:`plain`. A mention
    has no letter, digit or underscore next to it. Null and empty phrases
    are mentioned nowhere.
    """
    candidates = _written(phrase_candidates(texts, phrases, key), "phrase-candidates")
    quoted = F.concat(F.lit(r"\Q"), F.replace("phrase", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<![{_LETTER}])"), quoted, F.lit(f"(?![{_LETTER}])"))
    return candidates.join(likely_among(texts.select(key, "text"), candidates, [key]), key).where(
        F.contains("text", "phrase") & F.regexp("text", whole)
    ).select(key, "phrase")
