from pyspark.sql import functions as F

from tabml.llm.licenses import NOTICES, Notices, find_licences

ROWS = [
    (1, "a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                     "of this software and associated documentation files, to deal in the Software\n"
                     "without restriction\n\nmore"),
    (2, "a/b/c/x.py", "print(1)"),
    (3, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
    (4, "a/y.py", None),
    (5, "a/b/z.py", "# Licensed under the Apache License, Version 2.0."),
    (6, "other/z.py", "a driving licence is needed here"),
    (7, None, ""),
    (8, "ab/x.py", "next to a, not below it"),
]


def test_own_notices_and_the_nearest_directory(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, path string, text string").withColumn("licence", F.lit(0))
    found = {r.doc_id: (r.licence, r.inherited_from) for r in
             find_licences(docs, F.col("path"), F.col("text")).collect()}
    assert found == {1: ("MIT", None), 2: ("GPL-3.0", "a/b/"), 3: ("GPL-3.0", None), 4: ("MIT", "a/"),
                     5: ("Apache-2.0", None), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_every_notice_is_closest_to_its_own_licence():
    known = Notices(NOTICES)
    for name, texts in NOTICES.items():
        for text in texts:
            assert known.licence(f"Some words before.\n{text}.\nSome after.")["licence"] == name


HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {name} as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {name} for more details.

import os
"""
VERBATIM = """
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""


def test_usual_headers_and_the_beginnings_of_licence_files():
    known = Notices(NOTICES)
    texts = {
        HEADER.format(name="General Public License"): "GPL-3.0",
        HEADER.format(name="Affero General Public License"): "AGPL-3.0",
        HEADER.format(name="Lesser General Public License"): "LGPL-3.0",
        f"        GNU GENERAL PUBLIC LICENSE\n         Version 3, 29 June 2007\n{VERBATIM}": "GPL-3.0",
        f"        GNU GENERAL PUBLIC LICENSE\n         Version 1, February 1989\n{VERBATIM}": "GPL-1.0",
        f"    GNU AFFERO GENERAL PUBLIC LICENSE\n      Version 3, 19 November 2007\n{VERBATIM}": "AGPL-3.0",
        f"    GNU LESSER GENERAL PUBLIC LICENSE\n      Version 2.1, February 1999\n{VERBATIM}": "LGPL-2.1",
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n": "MPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM": "CC0-1.0",
        "BSD 2-Clause License\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
        "are permitted provided that the following conditions are met:\n": "BSD-2-Clause",
    }
    assert {text: known.licence(text)["licence"] for text in texts} == texts
