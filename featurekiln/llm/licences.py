"""Licence notices in texts, by a trained paragraph classifier that templates confirm.

A paragraph is a line.  Its words and word pairs, hashed to a sparse vector, go through a multinomial logistic
regression that knows the families of :data:`NOTICES` and an unknown class.  The unknown class is learned from
the paragraphs of a bounded sample of the corpus.  Its bias is then shifted so that at most one sampled
paragraph in a thousand would pass as a licence.  A predicted family only counts if the paragraph also holds
at least ``OVERLAP`` of the word pairs of one of that family's notices.

That last rule also saves work: a line that holds so much of a notice holds one of a few telling words, so only
lines with one of these :func:`anchors` are split into words and classified.

Training, scoring and comparing run in Spark's own operators, without Python on the executors.  Texts that are
null or hold no notice return no row; an empty table gives an empty result.  Repeated notices are listed each.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import product
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.store import stored

FEATURES = 1 << 12
SAMPLE = 200
OVERLAP = 0.6
UNKNOWN = "unknown"

# Usual short notices, titles and SPDX identifiers of each licence family.  An identifier is listed without the words
# that all SPDX lines share, so that these alone don't make a line one of the family.
NOTICES = {
    "apache": ["licensed under the apache license version 2.0", "released under the apache 2.0 license",
               "apache license", "identifier apache"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "mit license", "identifier mit"],
    "bsd": ["licensed under the bsd license", "released under the 3 clause bsd license",
            "redistribution and use in source and binary forms with or without modification are permitted",
            "bsd license", "bsd 2 clause", "bsd 3 clause", "identifier bsd", "identifier 0bsd"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "released under the gnu general public license", "licensed under the gnu gpl version 2",
            "this program is free software you can redistribute it and or modify it",
            "licensed under the gnu lesser general public license",
            "gnu general public license", "gnu lesser general public license", "gnu affero general public license",
            "identifier gpl", "identifier lgpl", "identifier agpl"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license",
            "licensed under the mozilla public license version 2.0", "mozilla public license", "identifier mpl"],
    "creative-commons": ["licensed under cc by nc 4.0", "licensed under cc by sa 4.0", "licensed under cc by 4.0",
                         "this work is licensed under a creative commons attribution 4.0 international license",
                         "creative commons attribution", "creative commons legal code", "identifier cc by"],
    "public-domain": ["released into the public domain", "this work is in the public domain",
                      "this is free and unencumbered software released into the public domain",
                      "cc0 1.0 universal", "the unlicense", "identifier cc0", "identifier unlicense"],
    "proprietary": ["all rights reserved", "copyright all rights reserved", "proprietary and confidential",
                    "proprietary license", "identifier licenseref proprietary"],
}
_AROUND = ["", "note", "spdx license", "copyright 2020 the authors", "see the file for details"]


def words_of(paragraph: Column) -> Column:
    """Lower-case words; version numbers stay whole."""
    plain = F.regexp_replace(F.lower(paragraph), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Every two consecutive words, joined by a space."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat_ws(" ", a, b))


def anchors(overlap: float = OVERLAP) -> list[str]:
    """Words of which every line that holds ``overlap`` of a notice's word pairs has at least one."""
    chosen: list[str] = []
    pairs = [list({*zip(words, words[1:])}) for notices in NOTICES.values() for words in map(str.split, notices)]
    while True:
        missed = [p for p in pairs if sum(not {*pair} & {*chosen} for pair in p) >= overlap * len(p)]
        if not missed:
            return chosen
        # Longer words are rare in other text; of these, the one that most notices share.
        counts = Counter(word for p in missed for word in {w for pair in p for w in pair} - {*chosen})
        chosen.append(max(counts, key=lambda w: (len(w) > 5, counts[w], w)))


def paragraphs_of(docs: DataFrame, holding: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``paragraph`` and its ``words`` for every line with two or more words.

    With ``holding``, only lines that contain one of these strings, in any case.
    """
    def held(column: str) -> Column:
        plain = F.lower(column)
        return reduce(or_, [F.contains(plain, F.lit(word)) for word in holding]) if holding else F.lit(True)

    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
             .where(held("paragraph")))
    return lines.withColumn("words", words_of(F.col("paragraph"))).where(F.size("words") > 1)


def _vectors(paragraphs: DataFrame) -> DataFrame:
    grams = paragraphs.withColumn("grams", F.concat("words", pairs_of(F.col("words"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string")


def train(docs: DataFrame, sample: int = SAMPLE) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the least margin over the unknown class at which a family counts."""
    spark, families = docs.sparkSession, [*NOTICES]
    examples = [(float(label), " ".join([before, notice, after]))
                for label, family in enumerate(families) for notice in NOTICES[family]
                for before, after in product(_AROUND, repeat=2)]
    known = spark.createDataFrame(examples, "label double, paragraph string").withColumn(
        "words", words_of(F.col("paragraph")))
    # Corpus paragraphs that hold most of a notice are licences themselves and no examples of the unknown.
    some = docs.select("doc_id", "text").where("text IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    templates = F.array(*[F.lit(n) for notices in NOTICES.values() for n in notices])
    plain = F.regexp_replace(F.lower("paragraph"), r"[^\p{L}\p{N}.]+", " ")
    other = paragraphs_of(some.repartition(1)).withColumn("plain", plain).where(
        ~F.exists(templates, lambda t: F.contains(F.col("plain"), t)))
    other = other.select(F.lit(float(len(families))).alias("label"), "paragraph", "words")
    rows = _vectors(known.unionByName(other)).select("label", "features").coalesce(1).persist()
    try:
        model = LogisticRegression(family="multinomial", maxIter=25, regParam=1e-3).fit(rows)
        if model.numClasses <= len(families):  # no other paragraph to learn from
            return model, 0.0
        margin = margins(model, vector_to_array(F.expr("rawPrediction")))
        unknown = model.transform(rows).where(F.col("label") == len(families))
        least = unknown.agg(F.percentile(margin["margin"], F.lit(0.999))).first()[0]
        return model, max(0.0, least)
    finally:
        rows.unpersist()


def margins(model: LogisticRegressionModel, raw: Column) -> dict[str, Column]:
    """The likeliest family's position and its lead over the unknown class."""
    best = F.array_max(F.slice(raw, 1, len(NOTICES)))
    unknown = F.get(raw, F.lit(len(NOTICES))) if model.numClasses > len(NOTICES) else F.lit(0.0)
    return {"family": F.array_position(raw, best), "margin": best - unknown}


def find_licences(docs: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``doc_id``, ``line``, ``family``, ``confidence``, ``overlap`` and ``paragraph`` of every licence notice."""
    model, least = train(docs)
    # Written out, so that no later condition is evaluated on lines without an anchor.
    lines = stored(paragraphs_of(docs, anchors(overlap)), "licence-lines")
    scored = model.transform(_vectors(lines))
    found = margins(model, vector_to_array(F.col("rawPrediction")))
    likely = scored.select(
        "doc_id", "line", "paragraph", pairs_of(F.col("words")).alias("pairs"), found["margin"].alias("margin"),
        F.get(F.array(*map(F.lit, NOTICES)), (found["family"] - 1).cast("int")).alias("family"),
    ).where(F.col("margin") > least)
    notices = F.broadcast(_notices(docs.sparkSession).select(
        "family", pairs_of(words_of(F.col("notice"))).alias("notice")))
    held = F.size(F.array_intersect("pairs", "notice")) / F.size(F.array_distinct("notice"))
    # One row for each notice of the family: a handful, known from the list above.
    compared = likely.join(notices, "family").withColumn("overlap", held).where(F.col("overlap") >= overlap)
    return compared.groupBy("doc_id", "line", "family", "paragraph").agg(
        F.max(1 / (1 + F.exp(-F.col("margin")))).alias("confidence"), F.max("overlap").alias("overlap"))


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice of every document."""
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"))
