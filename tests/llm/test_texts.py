"""Personal data, languages, source weights, page texts, URL verdicts, licences."""

import math

from pyspark.sql import functions as F

from coverhouse.llm import language, licenses, mixing, pii, url_filter


def test_personal_data_spans():
    # Numbers and addresses are made up; the card and account numbers are public test values.
    text = ("mail ann.b@mail.example.com, from 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112; "
            "call +1 (988) 555-2485; IBAN GB82 WEST 1234 5698 7654 32; é a@b.c_d@e.f")
    found = [(k, text[s:e]) for k, s, e, _ in pii.find_spans(text)]
    assert found == [("email", "ann.b@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert pii.find_spans("") == [] and pii.find_spans("7" * 200_000) == []
    assert pii.find_spans("1.2.3." + "0" * 5000 + "4") == [("ip", 0, 5007, 0.6)]  # longer than a number may be


def test_personal_data_of_odd_rows(corpus):
    out = pii.span_digest(pii.personal_data(corpus([(1, None), (1, None), (None, "+1 988 555 2485")]))).collect()
    assert sorted((str(r.doc_id), r.n_phone, r.spans) for r in out) == [("1", 0, ""), ("1", 0, ""), ("None", 1, "phone:0:15")]


def test_language_of_held_out_documents(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = language.run_language_id(spark, sf_mid).where("held_out").join(documents, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(corpus):
    docs = corpus([(1, None), (2, ""), (3, "12² !? ½"), (4, "words")])
    model = language.fit_language_model(docs)
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "en"}
    named = corpus([(k, "words") for k in range(9)]).withColumns({"score": F.lit("x"), "lang_pred": F.lit(1)})
    assert [tuple(r)[-2:] for r in language.keep_identified(named).collect()] == [("x", 1)] * 9
    nothing = language.fit_language_model(docs.where("false"))
    assert nothing.predict("words") == ("und", 0.0)


def test_poisson_counts_follow_the_distribution(spark):
    rows = spark.range(20_000).select(F.shiftrightunsigned(F.xxhash64("id"), 12).cast("double").alias("u"))
    for rate in (0.3, 2.5, 30.9, 41.0, 41.9):
        n = rows.select(mixing.poisson_count(F.col("u") / float(1 << 52), F.lit(rate)).alias("n")).agg(
            F.avg("n"), F.var_samp("n")).first()
        assert abs(n[0] - rate) < 5 * math.sqrt(rate / 20_000) and abs(n[1] / min(rate, 30) - 1) < 0.1


def test_sources_reach_their_weights(spark):
    docs = spark.createDataFrame([(k, "word " * 10, "a" if k % 4 else "b") for k in range(4000)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    out = {r.source: r["count"] for r in mixing.mix_sources(docs, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert set(out) == {"a", "b"} and all(abs(n - 2000) < 250 for n in out.values())
    assert mixing.mix_sources(docs.where("false")).isEmpty()


def test_url_rules_and_parts(spark):
    urls = [None, "no scheme", "http://X.Example.ORG/es/1?q=/en", "https://a.example.org/en/12", "http://b.org/x#y", "http://c.com/de/",
            "http://ad.com?x", "http://free-bets.net/a", "http://b.net/a://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert out == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
                   2: ("x.example.org", "/es/1", "example.org/es/", "block"), 3: ("a.example.org", "/en/12", "example.org/en/1", "block"),
                   4: ("b.org", "/x", "org/", "allow"), 5: ("c.com", "/de/", "com/de/", "block"), 6: ("ad.com", "", None, "allow"),
                   7: ("free-bets.net", "/a", None, "block"), 8: ("b.net", "/a://c/d", None, "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id")).alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).isEmpty()


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = spark.createDataFrame([
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/a.py", "code"), (3, "p/q/b.py", None),
        (4, "p/q/r/COPYING", "text\nLicensed under the Apache License, Version 2.0."), (5, "p/q/r/s/c.py", ""),
        (6, "other/d.py", "This work is licensed under the GNU General Public License, version 3."), (7, "other/e.py", "x"), (8, None, None),
    ], "file_id long, path string, text string")
    out = {r.file_id: (r.license, r.found_in) for r in licenses.file_licenses(files).collect()}
    assert out == {1: ("MIT", "p/LICENSE"), 2: ("MIT", "p"), 3: ("MIT", "p"), 4: ("Apache-2.0", "p/q/r/COPYING"),
                   5: ("Apache-2.0", "p/q/r"), 6: ("GPL-3.0-only", "other/d.py"), 7: (None, None), 8: (None, None)}


MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int main() { return 0; }"""
GPL = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
import os"""
ISC = """Copyright (c) 2020, A. Writer

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
BSD = """Copyright (c) 2020, A. Writer
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""


def test_wrapped_headers_and_versions_are_told_apart(spark):
    texts = {"MPL-2.0": MPL, "GPL-2.0-or-later": GPL.format(";", "", ";", "2"), "GPL-3.0-or-later": GPL.format(":", "", ",", "3"),
             "LGPL-3.0-or-later": GPL.format(":", "Lesser ", ",", "3"), "LGPL-2.1-or-later": GPL.format(";", "Lesser ", ";", "2.1"),
             "AGPL-3.0-or-later": GPL.format(":", "Affero ", ",", "3"), "ISC": ISC, "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + THIRD,
             "GPL-2.0-only": "GNU General Public License, version 2", None: "A licence to print money.\n" + "word " * 50_000}
    rows = [(n, f"d{n}/{name}", text) for n, name in enumerate(("x.c", "LICENSE")) for text in texts.values()]
    files = spark.createDataFrame([(k, f"{k}/{path}", text, "x") for k, (_, path, text) in enumerate(rows + rows[:3])],
                                  "file_id long, path string, text string, license string")
    found = {r.file_id: r.license for r in licenses.file_licenses(files).collect()}
    want = [*texts, *texts, *list(texts)[:3]]
    assert [found[k] for k in range(len(want))] == want
    assert licenses.file_licenses(files.limit(0)).count() == 0
