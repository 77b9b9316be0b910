import textwrap
from importlib.resources import files

from shelfscope.llm import licenses

NOTICE = "Copyright (c) 2020, Example Authors\nAll rights reserved.\n\n"


def found(spark, docs, more_texts=None):
    rows = spark.createDataFrame(list(docs.items()), "doc_id string, text string")
    return {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(rows, more_texts).collect()}


def printed(name):
    text = files("shelfscope.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    return text.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 Example Authors")


def test_whole_text_of_each_license(spark):
    docs = {name: printed(name) for name in licenses.LONG_TEXTS}
    docs["MIT"] = "The MIT License (MIT)\n\n" + NOTICE + textwrap.fill(licenses.TEXTS["MIT"], 78)
    docs["ISC"] = "ISC License\n\n" + NOTICE + licenses.TEXTS["ISC"]
    docs["BSD-2-Clause"] = "BSD 2-Clause License\n\n" + NOTICE + licenses.TEXTS["BSD-2-Clause"].format("1. ", "2. ")
    docs["BSD-3-Clause"] = NOTICE + licenses.TEXTS["BSD-3-Clause"].format("* ", "* ", "* ").replace(
        "name of the copyright holder", "name of Example Inc.").replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND")
    got = found(spark, docs)
    assert got == {name: ([name], True) for name in docs}


def test_usual_forms(spark):
    apache, gpl = printed("Apache-2.0"), printed("GPL-2.0")
    docs = {"terms": apache.split("APPENDIX")[0], "more": apache + "\nAnd one more sentence.",
            "old address": gpl.replace(licenses.ADDRESS, licenses.OLD_ADDRESSES[0])}
    assert found(spark, docs) == {"terms": (["Apache-2.0"], True), "more": (["Apache-2.0"], False), "old address": (["GPL-2.0"], True)}


def test_texts_of_the_caller(spark):
    # Made up for the test.
    more = spark.createDataFrame([("You may read this aloud.", "Aloud-1.0")], "text string, license string")
    assert found(spark, {"a": NOTICE + "You may read\nthis aloud"}, more) == {"a": (["Aloud-1.0"], True)}


def test_sentences_that_wrap_before_copyright(spark):
    isc = NOTICE + licenses.TEXTS["ISC"].replace("above copyright", "above\ncopyright")
    bsd = NOTICE + licenses.TEXTS["BSD-2-Clause"].format("1. ", "2. ").replace("above copyright", "above\n   copyright")
    mit = licenses.TEXTS["MIT"].replace("OR COPYRIGHT", "OR\nCOPYRIGHT")
    apache = printed("Apache-2.0").replace("all copyright, patent", "all\ncopyright, patent").replace(
        "(c) You must retain, in the Source", "(c) You must retain,\nin the Source")
    docs = {"ISC": isc, "BSD-2-Clause": bsd, "MIT": "Copyright Example Inc. and others\n(c) Example\n" + mit, "Apache-2.0": apache}
    assert found(spark, docs) == {name: ([name], True) for name in docs}


def test_lines_that_name_a_license_or_only_look_like_it(spark):
    header = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance"
    docs = {"header": header, "spdx": "/* SPDX-License-Identifier: MIT */\nint x;", "german": "Komm\nmit\nmir", "capitals": "She studied at\nMIT\nfor years"}
    assert found(spark, docs) == {"header": (["Apache-2.0"], False), "spdx": (["MIT"], False), "german": ([], False), "capitals": ([], False)}
