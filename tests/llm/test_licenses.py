"""Notices are found with their place, also when words are changed."""

from tallyhouse.llm import license_texts
from tallyhouse.llm.licenses import NOTICES, find_licenses


def found(spark, text):
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()[0]
    return [(r.license, text[r.start:r.end]) for r in row.licenses]


def test_every_notice_is_found_in_the_midst_of_text(spark):
    docs = [(i, f"Über uns: {'wort ' * (i * 5)}{text}. Und mehr.") for i, (_, text) in enumerate(NOTICES)]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    for row in rows:
        assert [r.license for r in row.licenses] == [NOTICES[row.doc_id][0]]
        match = row.licenses[0]
        assert match.coverage == 1 and docs[row.doc_id][1][match.start:match.end].startswith(NOTICES[row.doc_id][1][:20])


def test_changed_words_and_near_misses(spark):
    changed = ("Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and its"
               " associated documentation files (the \"Software\"), to deal in the Software without restriction")
    assert found(spark, "x y " + changed + " z") == [("MIT", changed)]
    assert found(spark, "The license of the fishing club was released under water") == []
    both = found(spark, "Licensed under CC BY-NC 4.0. All rights reserved.")
    assert both == [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("all-rights-reserved", "All rights reserved")]


def test_whole_licenses_and_their_variants(spark):
    holder = "Neither the name of the Example University of Applied Sciences and Arts of Northern Somewhere nor"
    named = license_texts.BSD_3_CLAUSE.replace("Neither the name of the copyright holder nor", holder)
    for name, text in [("MIT", license_texts.MIT), ("BSD-2-Clause", license_texts.BSD_2_CLAUSE), ("BSD-3-Clause", named)]:
        assert found(spark, f"Copyright 2001 Foo. {text} End") == [(name, text[:-1])]
    lesser = ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
              " the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version")
    assert found(spark, lesser) == [("LGPL-2.1-or-later", lesser)]


def test_repeated_notices_are_all_found(spark):
    notice = ("all-rights-reserved", "All rights reserved")
    assert found(spark, "Copyright 2001 Foo. All rights reserved. Copyright 2003 Bar. All rights reserved.") == [notice] * 2
    assert found(spark, "All rights reserved. " * 5) == [notice] * 5
    assert found(spark, "".join(f"(c) {year} Holder {year}. All rights reserved.\n" for year in range(1990, 2010))) == [notice] * 20
    assert found(spark, "All members. All rights reserved.") == [notice]


def test_odd_rows(odd):
    rows = find_licenses(odd("licenses", "extra")).collect()
    assert len(rows) == 9 and rows[0].extra == "input" and not any(r.licenses for r in rows)
    assert find_licenses(odd(rows=[])).count() == 0
