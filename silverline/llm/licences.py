"""Licence notices in texts.

Known notices are looked up by MinHash over overlapping windows: a window twice
as long as a notice holds it whole, wherever it stands, and each band is one
hash function, so the two almost surely agree in some band.  What the bands
bring up is then compared exactly, shingle by shingle.  Licences of one family
share most of their words, so a notice must also show what sets it apart from
each notice like it.  Everything runs as native Spark expressions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.frames import saved

#: Names of licences, by their SPDX identifiers, and the words that announce them in texts and file headers.
ANNOUNCEMENTS = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "this Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "this Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-NC-SA-4.0", "licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-SA-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "this Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; version 2 of the License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("MIT", "released under the MIT License"),
    ("MIT", "licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
#: The announcements, and the licences themselves: each file in licence_texts has the name of its licence.
NOTICES = ANNOUNCEMENTS + tuple(
    (text.name.removesuffix(".txt"), text.read_text(encoding="utf-8"))
    for text in sorted(files("silverline.llm").joinpath("licence_texts").iterdir(), key=lambda text: text.name)
)

#: Hash functions.  A window that holds 0.8 of a notice agrees with it in one of them with probability 0.9999.
BANDS = 20


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column, size: int) -> Column:
    """A hash of each run of ``size`` words."""

    def of(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, size)]))

    return F.transform(F.array(_words(text)), of)[0]  # as a variable, the words are split once


def _lowest(shingles: Column, band: Column) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))


def scan(
    docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.8, size: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The licence notices in every text.

    Returns one row per text and licence found in it: id, licence, containment
    (the share of the notice's shingles of ``size`` words found in one window,
    at best) and word, where the first such window starts, from 0.  If a notice
    shares ``containment`` of its shingles with one of another licence, at least
    half of those it does not share must be there too.  A licence that names
    another one in the words of its announcement, as LGPL-2.1 does with
    GPL-2.0, counts as a notice of both.  Texts that
    are null or shorter than a notice have none.  Notices of fewer than
    ``size`` words cannot be found.  Rows that repeat an id are one text.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(notices), "licence string, notice string").withColumn("held", F.array_distinct(_shingles(F.col("notice"), size)))
    known = saved(known.where(F.size("held") > 0).select(F.monotonically_increasing_id().alias("notice"), "licence", "held", F.size("held").alias("length")))
    own = F.array_except("x.held", "y.held")
    alike = (F.size(own) > 0) & (F.size(own) <= (1 - containment) * F.col("x.length") + 1)
    apart = known.alias("x").join(F.broadcast(known.alias("y")), (F.col("x.licence") != F.col("y.licence")) & alike)  # notices only
    apart = apart.groupBy("x.notice").agg(F.collect_set(own).alias("apart"))
    known = saved(known.join(apart, "notice", "left").withColumn("apart", F.coalesce("apart", F.array().cast("array<array<bigint>>"))))
    banded = saved(known.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).withColumn("lowest", _lowest(F.col("held"), F.col("band"))))

    # The shingles that give the notices their values in the bands. A window without any of them agrees in no band.
    keys = banded.select("length", F.filter("held", lambda s: F.xxhash64(s, F.col("band")) == F.col("lowest"))[0].alias("key")).distinct()
    by_length: dict[int, set[int]] = {}
    for row in keys.collect():  # as many as the notices have words, at most
        by_length.setdefault(row.length, set()).add(row.key)
    literal = lambda values: F.array(*[F.lit(v).cast("bigint") for v in sorted(values)])
    every = literal(set().union(*by_length.values())) if by_length else F.array().cast("array<bigint>")

    hit = F.filter(F.array(_shingles(F.coalesce(text_col, F.lit("")), size)), lambda found: F.arrays_overlap(found, every))
    texts = saved(docs.select(F.col(id_col).alias("id"), F.explode(hit).alias("all")))
    lengths = F.array(*[F.struct(F.lit(n).alias("length"), literal(keys).alias("keys")) for n, keys in sorted(by_length.items())])
    if not by_length:
        lengths = F.array().cast("array<struct<length: int, keys: array<bigint>>>")
    windows = saved(
        texts.select("id", "all", F.explode(lengths).alias("of")).select("id", "all", "of.length", "of.keys").where(F.arrays_overlap("all", "keys"))
        .select("id", "all", "length", "keys", F.explode(F.expr("sequence(0, size(all) - 1, length)")).alias("word"))
        .select("id", "length", "keys", "word", F.slice("all", F.col("word") + 1, 2 * F.col("length")).alias("window"))
        .where(F.arrays_overlap("window", "keys")).drop("keys")
    )
    bands = windows.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).withColumn("lowest", _lowest(F.col("window"), F.col("band")))
    share = F.size(F.array_intersect("held", "window")) / F.col("length")
    found = bands.join(F.broadcast(banded.select("notice", "length", "band", "lowest")), ["length", "band", "lowest"])
    compared = found.drop("length").join(F.broadcast(known), "notice")
    told = F.forall("apart", lambda own: 2 * F.size(F.array_intersect(own, F.col("window"))) >= F.size(own))
    checked = compared.where(told).select("id", "licence", "word", share.alias("containment")).where(F.col("containment") >= containment)
    return checked.groupBy("id", "licence").agg(F.max("containment").alias("containment"), F.min("word").alias("word")).withColumnRenamed("id", id_col)
