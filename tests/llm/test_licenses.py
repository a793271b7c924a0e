"""Licence lines as real files have them, and the cosine against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter

from starflow.llm.licenses import LEAST_COSINE, matches, scan_licenses, templates

HEADS = {
    "MIT": ["SPDX-License-Identifier: MIT", "// Licensed under the MIT license.", "MIT License\n\nCopyright (c) 2020 A. Person\n\n"
            "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"],
    "Apache-2.0": ["# SPDX-License-Identifier: Apache-2.0", "                                 Apache License\n   Version 2.0, January 2004",
                   '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance'],
    "GPL-3.0": ["                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0"],
    "BSD-3-Clause": ["BSD 3-Clause License\n\nCopyright (c) 2021, A. Person", "/* SPDX-License-Identifier: BSD-3-Clause */"],
    "MPL-2.0": ["Mozilla Public License Version 2.0\n=====", "SPDX-License-Identifier: MPL-2.0"],
    None: ["You need a license to drive a car.", "The copyright of this story is held by nobody we know.", "public domain tales of the sea"],
}


def test_headers_and_titles_are_found(spark):
    cases = [(name, text) for name, texts in HEADS.items() for text in texts]
    files = spark.createDataFrame([(i, f"d{i}/file.txt", text) for i, (_, text) in enumerate(cases)], "file_id long, path string, text string")
    got = {r.file_id: r.license for r in scan_licenses(files, templates(spark)).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_cosines_equal_a_plain_version(spark):
    known = [tuple(r) for r in templates(spark).collect()]
    words = lambda text: Counter(re.findall(r"[^\W_]+", text.lower()))
    uses = Counter(w for _, text in known for w in words(text))
    spread = {w: sum(w in words(text) for _, text in known) for w in uses}
    weigh = lambda text: {w: n * (math.log((1 + len(known)) / (1 + spread.get(w, 0))) + 1) for w, n in words(text).items()}
    lines = [line for texts in HEADS.values() for text in texts for line in text.split("\n") if words(line)]
    got = {r.text_key: (r.license, r.cosine) for r in matches(spark.createDataFrame([(x, x) for x in set(lines)], "text_key string, text string"), templates(spark)).collect()}
    for line in lines:
        own, best = weigh(line), (0.0, "")
        for name, text in known:
            other = weigh(text)
            dot = sum(x * other.get(w, 0) for w, x in own.items())
            best = max(best, (dot / math.hypot(*own.values()) / math.hypot(*other.values()), name))
        if best[0] >= LEAST_COSINE:
            assert math.isclose(got[line][1], best[0], rel_tol=1e-9)
        else:
            assert line not in got
