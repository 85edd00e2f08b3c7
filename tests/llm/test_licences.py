import random

import pyarrow as pa

from ringledger.llm import text as T
from ringledger.llm.licences import TEMPLATES, Scanner, licence_notices
from tests.llm.samples import documents, odd_texts, prose, words


def scan(texts):
    scanner = Scanner(TEMPLATES)
    return [m for _, run in T.slices(pa.array(texts)) for m in scanner.scan(run)]


def test_every_template_is_found_wherever_it_lies():
    rng = random.Random(10)
    texts, names = [], []
    for name, own in TEMPLATES.items():
        for template in own:
            for _ in range(20):
                texts.append(f"{prose(rng, rng.randint(0, 60))} {template.upper()} {prose(rng, rng.randint(0, 60))}")
                names.append(name)
    found = scan(texts)
    assert all(name in {m[0] for m in ms} for name, ms in zip(names, found))
    assert all(m[2] == 1 for name, ms in zip(names, found) for m in ms if m[0] == name)


def test_edited_notice_and_unrelated_text():
    notice = TEMPLATES["MIT"][-1].replace("sublicense", "relicense")
    assert [m[0] for m in scan([notice])[0]] == ["MIT"]
    assert scan([prose(random.Random(1), 5000), "released under the moon license"]) == [[], []]


def test_every_notice_of_a_licence_is_returned():
    rng = random.Random(3)
    long, short = TEMPLATES["MIT"][-1], TEMPLATES["MIT"][0]
    parts = [long, prose(rng, 300), long, long.replace("Permission is", "Permission was"), long, short, short, prose(rng, 7), short]
    places = [sum(len(words(p, "[^\\W_]+")) for p in parts[:i]) for i in range(len(parts))]
    found = scan([" ".join(parts)])[0]
    assert [m[0] for m in found] == ["MIT"] * 7
    assert [m[1] for m in found] == [places[0], places[2], places[3] + 2, places[4], places[5], places[6], places[8]]


def test_name_and_version_decide_between_similar_licences():
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    short = "It is licensed under the GNU {} License, version {}."
    cases = [("General Public", "2", ["GPL-2.0"]), ("General Public", "3", ["GPL-3.0"]), ("Lesser General Public", "2.1", ["LGPL-2.1"]),
             ("Lesser General Public", "3", ["LGPL-3.0"]), ("Affero General Public", "3", ["AGPL-3.0"]), ("General Public", "9", [])]
    for kind, version, names in cases:
        texts = [short.format(kind, version), header.format("program", kind, version), header.format("library", kind, version)]
        assert [[m[0] for m in ms] for ms in scan(texts)] == [names] * 3, (kind, version)


def test_a_passage_that_licences_share_goes_to_the_one_named():
    rest = "(the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    texts = [f"Licensed under the Apache License, Version 2.0 {rest}", f"Licensed under the Educational Community License, Version 2.0 {rest}",
             f"The contents of this file are subject to the Mozilla Public License Version 1.1 {rest}"]
    assert [[m[0] for m in ms] for ms in scan(texts)] == [["Apache-2.0"], ["ECL-2.0"], ["MPL-1.1"]]


def test_columns_and_odd_texts(spark):
    rows = documents(spark, odd_texts()).select(licence_notices("text").alias("n")).collect()
    assert [r["n"] for r in rows] == [[]] * 10
