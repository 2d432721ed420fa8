"""Find licence notices in texts, with DataFrame functions only.

A text's five-word shingles are cut into small overlapping windows. The least
permuted hashes of a window are its MinHash bands; they retrieve the templates
that share a band. Template windows start at every shingle and text windows at
every ``STEP``-th, so an unbroken run of ``WINDOW + STEP - 1`` shingles always
holds a window that equals one of the template and meets it in every band, and any
passage that keeps 0.8 of a template of that length has such a run. A band misses a
window of which a share s survives with probability 1 - s. Shorter notices use
windows of one shingle. Exact shingle containment then verifies each match.

Templates are few and known; they are broadcast, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
WINDOW, STEP = 3, 2
SEEDS = (11, 23)           # one permutation, and one band, each
MAX_TEMPLATE_KEYS = 200_000    # beyond these, texts meet templates in a shuffle join


def _gnu(name: str, version: str, date: str) -> list[str]:
    """The usual notices of a GNU licence; they differ in its name and version only."""
    terms = f"it under the terms of the GNU {name}"
    source = "as published by the Free Software Foundation"
    return [f"{terms} {source}, either version {version} of the License",
            f"{terms} {source}, version {version} of the License",
            f"{terms}, version {version}, {source}",
            f"This work is licensed under the GNU {name}, version {version}",
            f"licensed under the GNU {name} v{version}",
            f"licensed under the GNU {name} v{float(version)}",
            f"GNU {name} Version {version}, {date}"]


def _creative_commons() -> dict[str, list[str]]:
    """The notices that the licence chooser gives, for versions 3.0 and 4.0."""
    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
             "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    found = {}
    for code, name in names.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            if version == "3.0":
                full = name.replace("NoDerivatives", "NoDerivs")
            else:
                full = name
            found[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}",
                f"This work is licensed under a Creative Commons {full} {version} {scope} License",
                f"available under the Creative Commons {full} License {version}"]
    return found


_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, "
              "are permitted provided that the following conditions are met")
_BSD_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list "
               "of conditions and the following disclaimer.")
_BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this "
               "list of conditions and the following disclaimer in the documentation and/or other "
               "materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be "
              "used to endorse or promote products derived from this software without specific "
              "prior written permission.")
_BSD_WARRANTY = ("This software is provided by the copyright holders and contributors \"as is\" and "
                 "any express or implied warranties, including, but not limited to, the implied "
                 "warranties of merchantability and fitness for a particular purpose are disclaimed.")

# Licence notices by SPDX identifier, in the wording that the licences or their stewards give.
# Identifiers of GNU licences do not tell whether later versions are allowed too.
NOTICES = {
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted. The software is provided \"as is\" and the author "
        "disclaims all warranties with regard to this software"],
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "Artistic-2.0": [
        "it under the terms of the Artistic License 2.0",
        "This is free software, licensed under: The Artistic License 2.0"],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License",
        f"{_BSD_START}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY} {_BSD_WARRANTY}",
        f"{_BSD_START}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_WARRANTY}"],
    # The first words alone do not tell the BSD licences apart; this one is the most common.
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        _BSD_START,
        f"{_BSD_START}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY} 3. {_BSD_NAMES} {_BSD_WARRANTY}",
        f"{_BSD_START}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_NAMES} {_BSD_WARRANTY}"],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license"],
    **_creative_commons(),
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "This work is marked with CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to"],
    "CDDL-1.0": [
        "The contents of this file are subject to the terms of the Common Development and "
        "Distribution License"],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0"],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies"],
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "this software and associated documentation files"],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event "
        "will the authors be held liable for any damages arising from the use of this software"],
}


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _numbers(first: int, last: Column, step: int = 1) -> Column:
    """``first``, ``first + step``, ... up to ``last``; none when ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; words are runs of letters and digits, lower-cased."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                 F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    return let(words, lambda w: F.transform(
        _numbers(0, F.size(w) - WORDS), lambda i: F.xxhash64(*(w[i + k] for k in range(WORDS)))))


def _bands(s: Column, seed: int, step: int) -> Column:
    """The least hash under one permutation in each window of shingles."""
    return F.transform(_numbers(0, F.size(s) - WINDOW, step), lambda i: F.least(
        *(F.xxhash64(F.lit(seed), s[i + k]) for k in range(WINDOW))))


def _windows(s: Column, bands: list[Column], step: int) -> Column:
    """(scale or band, first shingle, key) of every window."""
    def keyed(keys: Column, band: int, step: int) -> Column:
        return F.transform(keys, lambda key, i: F.struct(
            F.lit(band).alias("band"), (i * step).alias("at"), key.alias("key")))

    return F.concat(keyed(s, 0, 1), *(keyed(b, n, step) for n, b in enumerate(bands, 1)))


def template_windows(templates: DataFrame) -> DataFrame:
    """Keys of all windows of ``templates`` (license, text), with what verification needs."""
    long = F.size("shingles") >= WINDOW + STEP - 1
    return (templates.select("license", shingles(F.col("text")).alias("shingles"))
            .select("license", "shingles", F.explode(_windows(
                F.col("shingles"), [_bands(F.col("shingles"), s, 1) for s in SEEDS], 1)).alias("w"))
            .where((F.col("w.band") > 0) == long)
            .select("license", F.col("shingles").alias("template"), "w.band",
                    F.col("w.at").alias("offset"), "w.key"))


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (license, text)."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, texts in NOTICES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, key: str, text: str, templates: DataFrame,
                  containment: float = 0.8) -> DataFrame:
    """Passages of ``docs`` that hold at least ``containment`` of a template's shingles.

    ``templates`` has columns license and text, each text of five words or more.
    Returns ``key``, ``license``, ``first_word`` (from 0; where the template would
    start) and ``containment``. Where several templates match at the same place,
    as versions of one notice do, the one that shares most with the text counts. Null, empty and shorter texts have no match;
    repeated rows give one result. Other columns of ``docs`` are not touched.
    """
    known = template_windows(templates)
    keys = [(r.band, r.key) for r in known.select("band", "key").distinct()
            .limit(MAX_TEMPLATE_KEYS + 1).collect()]
    few = len(keys) <= MAX_TEMPLATE_KEYS

    def meets(found: Column, band: int) -> Column:
        wanted = [k for b, k in keys if b == band]
        return F.arrays_overlap(found, F.array(*map(F.lit, wanted)).cast("array<bigint>"))

    def scan(s: Column) -> Column:
        bands = F.array(*(_bands(s, seed, STEP) for seed in SEEDS))
        return let(bands, lambda b: F.when(
            meets(s, 0) | meets(b[0], 1) | meets(b[1], 2) if few else F.lit(True),
            F.struct(s.alias("shingles"), _windows(s, [b[0], b[1]], STEP).alias("windows"))))

    slack = F.ceil(F.size("template") * (1 - containment)).cast("int")
    start = F.greatest(F.col("at") - F.col("offset") - slack, F.lit(0))
    matched = (
        docs.select(F.col(key).alias("doc"), let(shingles(F.col(text)), scan).alias("found"))
        .select("doc", "found.shingles", F.inline_outer("found.windows"))
        .join(F.broadcast(known) if few else known, ["band", "key"])
        .select("doc", "license", "template", start.alias("start"), F.slice(
            "shingles", start + 1, F.size("template") + 2 * slack).alias("passage"))
        .withColumn("shared", F.array_intersect("passage", "template")))
    # All windows of one passage agree on where it starts: its first shared shingle tells.
    lead = F.col("shared")[0]
    return (matched.where(F.size("shared") > 0)
            .select("doc", "license", F.size("shared").alias("size"),
                    (F.col("start") + F.array_position("passage", lead)
                     - F.array_position("template", lead)).alias("first_word"),
                    (F.size("shared") / F.size(F.array_distinct("template"))).alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy("doc", "first_word")
            .agg(F.max(F.struct("size", "containment", "license")).alias("best"))
            .select(F.col("doc").alias(key), "best.license", "first_word", "best.containment"))
