"""Licences of files: from their own notices, or from the nearest directory above.

A file is searched for notices in three readings: its lines, its sentences with
the marks of comments and the line breaks removed, and the whole comment at its
top; a licence file is also read as one text. A notice takes the licence whose
template is most like it by the cosine of TF-IDF weights, summed over common terms
only. A file without a notice of its own inherits from the licence file in the
nearest directory above it, found by joins on paths.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation, {}.")
_LATER = "either version {} of the License, or (at your option) any later version"


def _gnu(kind: str, short: str, version: str, dated: str) -> tuple[tuple[str, str], ...]:
    """Notices of one version of a GNU licence, and the title of its text."""
    name = f"{short}-{version if '.' in version else version + '.0'}"
    return (
        (f"{name}-only", f"GNU {kind}General Public License, version {version}"),
        (f"{name}-only", f"This work is licensed under the GNU {kind}General Public License, version {version}."),
        (f"{name}-only", _GNU.format(kind, f"version {version} of the License")),
        (f"{name}-or-later", _GNU.format(kind, _LATER.format(version))),
        (f"{name}-or-later", f"Licensed under the GNU {kind}General Public License, version {version} or any later version."),
        (f"{name}-only", f"GNU {kind}General Public License Version {version}, {dated} Copyright (C) Free Software Foundation, Inc."),
    )


#: Standard notices by SPDX name; a licence may have several.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *_gnu("", "GPL", "2", "June 1991"),
    *_gnu("", "GPL", "3", "29 June 2007"),
    *_gnu("Lesser ", "LGPL", "2.1", "February 1999"),
    *_gnu("Lesser ", "LGPL", "3", "29 June 2007"),
    *_gnu("Affero ", "AGPL", "3", "19 November 2007"),
    # The third condition tells the two BSD licences apart; it is the longer notice.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
NOTICE = r"(?i)licen[cs]e|copyright|permission (is|to)|redistribution and use|public domain"
#: What may stand before the text of a line in a comment.
COMMENT = r"^[ \t]*(/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _spans(text: Column, whole: Column) -> Column:
    """The lines, sentences and header of a text that speak of a licence, and with
    ``whole`` the text itself."""
    lines = F.split(text, "\r?\n")
    bare = F.transform(lines, lambda x: F.regexp_replace(x, COMMENT, ""))
    code = F.transform(lines, lambda x: ~(x.rlike(COMMENT) | x.rlike(r"^\s*$")))
    first = F.coalesce(F.array_position(code, True), F.lit(0))  # 0 if all lines are comments
    header = F.array_join(F.slice(bare, 1, F.when(first > 0, first - 1).otherwise(F.size(bare)).cast("int")), " ")
    joined = F.array_join(bare, " ")
    # A sentence ends before a capital or the number of a clause, but not inside "v. 2.0".
    sentences = F.split(joined, r"(?<=[.:;])\s+(?=\p{Lu}|\d+\.\s)")
    spans = F.concat(bare, sentences, F.array(header), F.when(whole, F.array(joined)).otherwise(F.array()))
    return F.array_distinct(F.filter(spans, lambda x: x.rlike(NOTICE)))


def _directory(path: Column) -> Column:
    """Directory of a path, without a closing slash; empty for the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def match_notices(notices: DataFrame) -> DataFrame:
    """Licence of each distinct notice: ``notice``, ``license``, ``cosine``.

    ``notices`` has one row for each: ``notice`` (a name) and ``terms``. Terms
    are weighted by how few of these notices and the templates hold them.
    """
    spark = notices.sparkSession
    templates = spark.createDataFrame([(-1 - k, name, text) for k, (name, text) in enumerate(TEMPLATES)],
                                      "notice long, license string, text string")
    both = notices.select("notice", "terms").unionByName(templates.select("notice", _terms(F.col("text")).alias("terms")))
    counts = both.select("notice", F.explode("terms").alias("term")).groupBy("notice", "term").agg(F.count("*").alias("tf"))
    rarity = counts.groupBy("term").agg(F.count("*").alias("df"))
    total = both.count()
    weights = counts.join(rarity, "term").select("notice", "term", (
        F.col("tf") * (F.log((F.lit(1.0) + total) / (F.col("df") + 1)) + 1)).alias("w")).checkpoint()
    norms = weights.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    weights = weights.join(norms, "notice").select("notice", "term", (F.col("w") / F.col("norm")).alias("w"))
    known = F.broadcast(weights.join(templates.select("notice", "license"), "notice").select(
        F.col("notice").alias("template"), "license", "term", F.col("w").alias("v")))  # as many rows as the templates have terms
    cosines = weights.join(known, "term").groupBy("notice", "template", "license").agg(
        F.sum(F.col("w") * F.col("v")).alias("cosine"))
    best = cosines.groupBy("notice").agg(F.max(F.struct(F.round("cosine", 9).alias("cosine"), "license")).alias("best"))
    return best.where(F.col("best.cosine") >= LEAST_COSINE).select("notice", "best.license", "best.cosine")


def file_licenses(files: DataFrame) -> DataFrame:
    """``file_id``, ``path``, ``license``, ``cosine`` and ``found_in`` of every file.

    ``found_in`` is the file's own path, or that of the directory whose licence
    file it inherits from; all three are null if there is neither. Of several
    licences in one place the best match counts, then the last by name. Null and
    empty texts hold no notice, and a null path inherits nothing. Repeated rows
    give repeated results; other columns are ignored.
    """
    spans = _spans(F.col("text"), F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False)))
    notices = files.where(F.col("text").rlike(NOTICE)).select("file_id", "path", F.explode(F.transform(spans, _terms)).alias(
        "terms")).withColumn("notice", F.xxhash64("terms")).checkpoint()
    matched = match_notices(notices.groupBy("notice").agg(F.first("terms").alias("terms")))
    own = notices.join(matched, "notice").groupBy("file_id", "path").agg(
        F.max(F.struct((F.col("cosine") * F.size(F.array_distinct("terms"))).alias("extent"), "cosine", "license")).alias(
            "own")).checkpoint()

    given = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.max("own").alias("given"))
    # Directories, not files, look upwards: each asks for itself and all above it.
    directories = files.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(given, "above").groupBy(
        "directory").agg(F.max(F.struct(F.char_length("above").alias("depth"), "above", "given")).alias("near"))

    named = files.select("file_id", "path", _directory(F.col("path")).alias("directory"))
    out = named.join(own.withColumnsRenamed({"file_id": "own_id", "path": "own_path"}), F.col("file_id").eqNullSafe(
        F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left").join(nearest, "directory", "left")
    best = F.coalesce("own", "near.given")
    return out.select("file_id", "path", best["license"].alias("license"), best["cosine"].alias("cosine"),
                      F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("found_in"))
