"""Licences of files, found in their notices and inherited from directories.

The lines of a file that speak of a licence, and whole licence files, become
sparse TF-IDF vectors; the licence template with the greatest cosine names them.
A file without a notice takes the licence of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_COSINE = 0.5
#: Words of which every licence notice has one.
CUE = r"(?i)licen[cs]e|copyright|spdx|public domain"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
#: Short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license; redistribution and use in source and binary forms",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, NonCommercial",
    "CC0-1.0": "CC0 1.0 Universal, dedicated to the public domain",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License; permission is hereby granted, free of charge",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


#: Titles, as licence texts and headers give them.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal",
    "GPL-3.0": "GNU General Public License version 3",
    "LGPL-3.0": "GNU Lesser General Public License version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: Lines that name a licence by its title or SPDX identifier.
LINES = ("{title}", "Licensed under the {title}", "This file is licensed under the terms of the {title}, see the LICENSE file",
         "SPDX-License-Identifier: {license}")


def templates(spark: SparkSession, notices: dict[str, str] = NOTICES, titles: dict[str, str] = TITLES) -> DataFrame:
    """Several templates per licence (``license``, ``text``): its notice, and each usual line with its title."""
    rows = [*notices.items(), *((k, line.format(license=k, title=title)) for k, title in titles.items() for line in LINES)]
    return spark.createDataFrame(rows, "license string, text string")


def _terms(texts: DataFrame, key: str) -> DataFrame:
    """How often each text has each word; words are letters and digits, lower-cased."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return texts.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count("*").alias("uses"))


def matches(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The best template of each distinct ``text``: ``text_key``, ``license``, ``cosine``."""
    count = F.lit(float(known.count()))
    known = known.withColumn("template", F.xxhash64("license", "text"))
    found = _terms(known, "template")
    rarity = found.groupBy("term").agg((F.log((1 + count) / (1 + F.count("*"))) + 1).alias("idf"))
    weights = found.join(rarity, "term").withColumn("weight", F.col("uses") * F.col("idf"))
    norms = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm")).join(
        known.select("template", "license").distinct(), "template")
    own = _terms(texts, "text_key").join(F.broadcast(rarity), "term", "left").withColumn(
        "own_weight", F.col("uses") * F.coalesce("idf", F.log(1 + count) + 1)).select("text_key", "term", "own_weight")
    norm = own.groupBy("text_key").agg(F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("norm"))
    dots = own.join(F.broadcast(weights.select("template", "term", "weight")), "term").groupBy("text_key", "template").agg(
        F.sum(F.col("own_weight") * F.col("weight")).alias("dot"))
    scored = dots.join(F.broadcast(norms), "template").join(norm, "text_key").withColumn(
        "cosine", F.col("dot") / (F.col("norm") * F.col("template_norm")))
    best = scored.groupBy("text_key").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("text_key", "best.license", "best.cosine").where(F.col("cosine") >= LEAST_COSINE)


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, known: DataFrame) -> DataFrame:
    """``file_id``, ``path``, ``license``, ``cosine`` and ``license_source`` of each file.

    ``files`` has ``file_id``, ``path`` and ``text``; ``known`` are the templates, a short list
    (``license``, ``text``).  ``license_source`` is ``notice``, ``directory`` (with
    ``inherited_from``) or null where nothing was found.  Of several notices the nearest match
    counts, ties by name.  Null or empty texts have no notice, a null path inherits nothing, and
    each row with a repeated id is judged by the id's best notice.
    """
    files = files.select("file_id", "path", F.coalesce("text", F.lit("")).alias("text"))
    whole = F.coalesce(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(CUE))
    notices = files.select("file_id", "path", whole.alias("whole"), F.explode(
        F.when(whole, F.concat(F.array("text"), lines)).otherwise(lines)).alias("text")).withColumn(
        "text_key", F.sha2("text", 256))
    # Notices repeat a lot: each distinct one is compared once.
    best = matches(notices.groupBy("text_key").agg(F.first("text").alias("text")), known)
    named = notices.select("file_id", "path", "whole", "text_key").join(best, "text_key")
    own = named.groupBy("file_id").agg(F.max(F.struct("cosine", "license")).alias("own"))
    folders = named.where("whole").groupBy(_folder(F.col("path")).alias("above")).agg(
        F.max(F.struct("cosine", "license")).alias("given"))
    folder = _folder(F.col("path"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    inherited = (files.where("path is not null").select(folder.alias("folder")).distinct()
                 .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
                 .groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("inherited")))
    return (files.select("file_id", "path", folder.alias("folder")).join(own, "file_id", "left")
            .join(inherited, "folder", "left").select(
                "file_id", "path", F.coalesce("own.license", "inherited.given.license").alias("license"),
                F.coalesce("own.cosine", "inherited.given.cosine").alias("cosine"),
                F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("license_source"),
                F.when(F.col("own").isNull(), F.col("inherited.above")).alias("inherited_from")))
