"""Licence notices in texts, by the Dice coefficient over word bigrams.

A notice is a line or a paragraph. It is compared only with templates whose
number of bigrams allows the wanted coefficient, and looked at only if it
holds one of a template's telling bigrams: a notice that is similar enough
misses too few bigrams to be without all of them.

All of it is built from DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and opening paragraphs of common licences, as their stewards word them.
TEMPLATES = """
MIT | Released under the MIT License.
MIT | Licensed under the MIT License.
MIT | This project is licensed under the terms of the MIT license.
MIT | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
Apache-2.0 | Licensed under the Apache License, Version 2.0.
Apache-2.0 | Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
GPL-3.0 | This work is licensed under the GNU General Public License, version 3.
GPL-3.0 | Licensed under the GNU General Public License v3.0.
GPL-2.0 | Licensed under the GNU General Public License, version 2.
LGPL-3.0 | Licensed under the GNU Lesser General Public License, version 3.
AGPL-3.0 | Licensed under the GNU Affero General Public License, version 3.
BSD-3-Clause | Released under the 3-Clause BSD License.
BSD-2-Clause | Released under the 2-Clause BSD License.
BSD | Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
MPL-2.0 | This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
ISC | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
Unlicense | This is free and unencumbered software released into the public domain.
CC0-1.0 | Released under CC0 1.0 Universal.
CC-BY-4.0 | Licensed under CC BY 4.0.
CC-BY-4.0 | This work is licensed under a Creative Commons Attribution 4.0 International License.
CC-BY-SA-4.0 | Licensed under CC BY-SA 4.0.
CC-BY-NC-4.0 | Licensed under CC BY-NC 4.0.
CC-BY-ND-4.0 | Licensed under CC BY-ND 4.0.
CC-BY-NC-SA-4.0 | Licensed under CC BY-NC-SA 4.0.
CC-BY-NC-ND-4.0 | Licensed under CC BY-NC-ND 4.0.
"""
#: Least Dice coefficient of a find.
LEAST = 0.8
UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_bigrams(templates: str = TEMPLATES) -> list[tuple[str, list[str]]]:
    """(licence, distinct word bigrams) of each line ``licence | notice``."""
    out = []
    for line in templates.strip().splitlines():
        name, notice = line.split(" | ", 1)
        words = re.findall("[a-z0-9]+", notice.lower())
        out.append((name, list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))))
    return out


def telling(templates: list[tuple[str, list[str]]], least: float = LEAST) -> list[str]:
    """Bigrams of which every notice similar to some template holds one: of each template those that fewest others have."""
    often: dict[str, int] = {}
    for _, bigrams in templates:
        for b in bigrams:
            often[b] = often.get(b, 0) + 1
    chosen: set[str] = set()
    for _, bigrams in templates:
        missed = int(len(bigrams) * (1 - least / (2 - least)) + 1e-9)
        chosen.update(sorted(bigrams, key=lambda b: (often[b], b))[: missed + 1])
    return sorted(chosen)


def _bigrams(unit: Column) -> Column:
    words = F.split(F.trim(unit), " ")
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def licence_notices(
    docs: DataFrame, text_column: str = "text", templates: str = TEMPLATES, least: float = LEAST, licences_column: str = "licences"
) -> DataFrame:
    """Add to each row the licences (licence, dice) that its text names, best first for each and in order of name.

    A null or empty text names none. A notice as similar to two licences names
    the first of them. The new column's name must be free.
    """
    known = template_bigrams(templates)
    plain = F.regexp_replace(F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), UPPER, SMALL), r"[^a-z0-9\n]+", " ")
    marks = r"(?:^|[ \n])(?:" + "|".join(b.replace(" ", "[ \\n]+") for b in telling(known, least)) + r")(?:[ \n]|$)"
    rows = docs.withColumn("_plain", plain).withColumn("_plain", F.when(F.col("_plain").rlike(marks), F.col("_plain")))
    paragraphs = F.transform(F.split("_plain", r"\n[ \n]*\n"), lambda p: F.regexp_replace(p, r"\s+", " "))
    units = F.filter(F.array_distinct(F.concat(F.split("_plain", "\n"), paragraphs)), lambda u: u.rlike(marks))
    rows = rows.withColumn("_units", F.transform(units, _bigrams))

    def compared(unit: Column) -> Column:
        finds = []
        for name, bigrams in known:
            fits = F.size(unit).between(len(bigrams) * least / (2 - least) - 1e-9, len(bigrams) * (2 - least) / least + 1e-9)
            dice = 2 * F.size(F.array_intersect(unit, F.array(*map(F.lit, bigrams)))) / (F.size(unit) + len(bigrams))
            finds.append(F.struct(F.when(fits, dice).otherwise(0.0).alias("dice"), F.lit(name).alias("licence")))
        return F.reduce(F.array(*finds), finds[0], lambda best, x: F.when(x["dice"] > best["dice"], x).otherwise(best))

    found = F.filter(F.transform("_units", compared), lambda x: x["dice"] >= least)
    rows = rows.withColumn("_found", F.coalesce(found, F.array().cast("array<struct<dice:double,licence:string>>")))
    names = F.array_sort(F.array_distinct(F.col("_found.licence")))
    best = F.transform(names, lambda n: F.struct(n.alias("licence"), F.array_max(F.transform(F.filter("_found", lambda x: x["licence"] == n), lambda x: x["dice"])).alias("dice")))
    return rows.withColumn(licences_column, best).drop("_plain", "_units", "_found")
