"""Licences of documents, from their notices or the directory they lie in.

Passages that speak of a licence are compared with known notices by the cosine
of their TF-IDF vectors.  A document without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import new_folder
from tabml.sources.tables import read_table

def _gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    """The title of a GNU licence and the headers that it recommends for files."""
    grant = (f"{{}} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
             f"as published by the Free Software Foundation, {{}}")
    later = f"either version {version} of the License, or (at your option) any later version"
    return (f"GNU {name} Version {version}, {dated}",
            f"This work is licensed under the GNU {name}, version {version}",
            grant.format("This program", later), grant.format("This library", later),
            grant.format("This program", f"version {version} of the License"))


#: SPDX identifier -> wordings by which texts declare the licence.
NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Licensed under the BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    "CC0-1.0": ("CC0 1.0 Universal", "Licensed under CC0 1.0",
                "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License",
                  "Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License",
                     "Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License",
                     "Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License"),
    "GPL-1.0": _gnu("General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": ("ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    "MPL-1.1": ("Mozilla Public License Version 1.1",
                "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may "
                "not use this file except in compliance with the License"),
    "MPL-2.0": ("Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|permission (is|to use)|cc0|redistribution|public domain|waived all copyright"
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)[^/]*$|/$"
TERM = r"[a-z]+|[0-9]+"
SIMILAR = 0.6


class Notices:
    """Known notices as sparse unit vectors of TF-IDF weights."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        texts = [(name, self._terms(text)) for name, many in notices.items() for text in many]
        frequency = Counter(term for _, terms in texts for term in terms)
        self._rare = math.log(1 + len(texts)) + 1
        self._idf = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in frequency.items()}
        self._known: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self._names = [name for name, _ in texts]
        for number, (_, terms) in enumerate(texts):
            for term, weight in self._unit(terms):
                self._known[term].append((number, weight))
        self.best = lru_cache(maxsize=100_000)(self._best)

    @staticmethod
    def _terms(text: str) -> Counter:
        return Counter(re.findall(TERM, text.lower()))

    def _unit(self, terms: Counter) -> list[tuple[str, float]]:
        weights = [(t, n * self._idf.get(t, self._rare)) for t, n in terms.items()]
        norm = math.sqrt(sum(w * w for _, w in weights)) or 1.0
        return [(t, w / norm) for t, w in weights]

    def _best(self, passage: str) -> tuple[float, str]:
        """The highest cosine and its licence, the first by name on ties."""
        cosines = [0.0] * len(self._names)
        for term, weight in self._unit(self._terms(passage)):
            for number, known in self._known.get(term, ()):
                cosines[number] += weight * known
        return min(((-round(c, 9), name) for c, name in zip(cosines, self._names)), default=(0.0, ""))

    def licence(self, text: str) -> dict | None:
        """The licence that a text declares in a line or a paragraph."""
        parts = {*text.split("\n"), *re.split(r"\n\s*\n", text)}
        found = min((self.best(p) for p in parts if re.search(SPEAKS_OF_LICENCE, p)), default=(0.0, ""))
        return {"licence": found[1], "similarity": -found[0]} if -found[0] >= SIMILAR else None


def declared_licence(text: Column, notices: Mapping[str, Sequence[str]] = NOTICES) -> Column:
    """A struct of the licence that a text declares and the cosine to its notice.

    Null for texts without a notice, null and empty ones."""
    kind = pa.struct([("licence", pa.string()), ("similarity", pa.float64())])

    @F.arrow_udf("licence string, similarity double")
    def judge(texts: pa.Array) -> pa.Array:
        known = Notices(notices)
        return pa.array([known.licence(t.as_py()) if t.is_valid else None for t in texts], kind)

    return judge(F.when(text.rlike(SPEAKS_OF_LICENCE), text))


def find_licences(docs: DataFrame, path: Column, text: Column, id: str = "doc_id",
                  notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``id, licence, similarity, inherited_from`` for every row.

    ``path`` has directories separated by ``/``.  Files named like LICENSE or
    COPYING, and a directory's own page (a path that ends in ``/``), speak for
    all below; of several in a directory the most similar counts, then the first
    by name.  Rows with a null path inherit nothing.  ``inherited_from`` is the
    directory a licence comes from, null for a document's own."""
    spark = docs.sparkSession
    folder = new_folder(spark, "licences")
    (docs.select(F.col(id).alias("id"), path.alias("path"), declared_licence(text, notices).alias("own"))
     .withColumn("directory", F.regexp_replace("path", "[^/]*$", "")).write.parquet(folder))
    judged = spark.read.parquet(folder)
    governing = (judged.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
                 .groupBy(F.col("directory").alias("above"))
                 .agg(F.min(F.struct((-F.col("own.similarity")).alias("distance"), "own.licence")).alias("law")))
    names = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(names) - 1),
                            lambda n: F.concat(F.array_join(F.slice(names, F.lit(1), n), "/"), F.lit("/")))
    inherited = (judged.where("own is null and directory <> ''").select("directory").distinct()
                 .withColumn("above", F.explode(ancestors)).join(governing, "above")
                 .groupBy("directory").agg(F.max_by(F.struct("above", "law"), F.length("above")).alias("from")))
    outside = F.col("own").isNull()
    return (judged.join(inherited, "directory", "left")
            .select(F.col("id").alias(id),
                    F.when(outside, F.col("from.law.licence")).otherwise(F.col("own.licence")).alias("licence"),
                    F.when(outside, -F.col("from.law.distance")).otherwise(F.col("own.similarity")).alias("similarity"),
                    F.when(outside, F.col("from.above")).alias("inherited_from")))


def find_page_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page, from its text or from the pages above it."""
    path = F.regexp_extract("url", r"^(?:[a-z]+://)?([^?#]*)", 1)
    text = F.regexp_replace("html", "<[^>]*>", "\n")
    return find_licences(read_table(spark, folder, "pages"), path, text, id="page_id")
