"""Find license notices in texts by diagonal voting.

Every run of a few words in a text is joined with the same run in the
license templates. The difference between the two positions is a diagonal:
a notice that is copied word for word puts all its votes on one. An added or
missing word moves the rest to a neighbouring diagonal, so neighbours are
merged. What then spans enough of a template is verified against its words.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import ascii_lower, shingles, words


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False


# Phrases that name a license by themselves, then the opening words of common notices.
TEMPLATES = [
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "you may not use this file except in compliance with the license"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]


def license_notices(spark: SparkSession, docs: DataFrame, templates: list[Template], doc_id: str = "doc_id", text: str = "text",
                    k: int = 3, slack: int = 3, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, n_words, notices)`` for every row of ``docs``.

    ``notices`` lists what was found, in order of position, as ``label``,
    ``exact``, ``start`` (the first word, from 0), ``length`` in words and
    ``similarity``. An exact template counts at every place where its words
    stand one after the other. Others may differ a little: by at most
    ``slack`` words between neighbouring diagonals, and by the edit
    similarity of the whole span. Templates of fewer than ``k`` words vote with
    all their words at once, and those without words find nothing. Null and empty texts have no words and no notices.
    Repeated rows and null ids are kept. Other columns are ignored.
    """
    listed = [(i, t.text.split(), t) for i, t in enumerate(templates)]
    given = spark.createDataFrame([(i, w, t.exact) for i, w, t in listed], "template int, w array<string>, exact boolean")
    sizes = sorted({min(k, len(w)) for _, w, _ in listed if w}) or [k]

    def runs(rows: DataFrame, size: int, *kept: str) -> DataFrame:
        return rows.select(*kept, F.lit(size).alias("size"), F.posexplode(shingles("w", size)).alias("at", "gram"))

    grams = reduce(DataFrame.unionByName, [
        runs(given.where(F.least(F.size("w"), F.lit(k)) == size).withColumn("grams", F.size("w") - size + 1), size,
             "template", "exact", "grams")
        for size in sizes
    ])
    texts = docs.select(F.col(doc_id), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    split = texts.select("text_key", words(F.col("text"), ascii_lower).alias("w"))
    in_texts = reduce(DataFrame.unionByName, [runs(split, size, "text_key") for size in sizes])
    votes = in_texts.withColumnRenamed("at", "position").join(F.broadcast(grams), ["size", "gram"]).drop("gram").distinct()
    by_diagonal = votes.groupBy("text_key", "template", "exact", "grams", (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("position").alias("first"), F.max(F.col("position") + F.col("size")).alias("end")
    )
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > slack)
    spans = (
        by_diagonal.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
        .groupBy("text_key", "template", "exact", "grams", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("end").alias("end"))
        .where(F.when(F.col("exact"), F.col("votes") == F.col("grams")).otherwise(F.col("votes") * 2 >= F.col("grams")))
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "template"))).alias("spans"))
    )
    found = stored(spans, "license-spans")

    known = F.array(*[
        F.struct(F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"), F.lit(" ".join(w)).alias("words")) for _, w, t in listed
    ])

    def verified(span):
        template = F.get(known, span["template"])
        words_there = F.array_join(F.slice("w", span["start"] + 1, span["end"] - span["start"]), " ")
        longer = F.greatest(F.length(words_there), F.length(template["words"]))
        return F.struct(
            template["label"].alias("label"), template["exact"].alias("exact"), span["start"].alias("start"),
            (span["end"] - span["start"]).alias("length"),
            (1 - F.levenshtein(words_there, template["words"]) / longer).alias("similarity"),
        )

    return (
        texts.join(found, "text_key", "left")
        .select(doc_id, "spans", words(F.col("text"), ascii_lower).alias("w"))
        .select(doc_id, F.size("w").cast("bigint").alias("n_words"), F.transform(F.coalesce("spans", F.array()), verified).alias("notices"))
        .withColumn("notices", F.filter("notices", lambda n: n["similarity"] >= F.when(n["exact"], 1.0).otherwise(similarity)))
    )
