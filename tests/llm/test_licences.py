"""Test the licence classifier on notices held out from training."""

import random
import textwrap

import pytest

from reelmart.llm import queries
from reelmart.llm.licences import find_notices, scan_licences, train_licence_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    uses_python_workers,
    stored_rows,
)

# The copyright holders and projects in these notices are fictional.
HELD_OUT_NOTICES = {
    "Quillbox is open source and DISTRIBUTED UNDER THE MIT LICENCE; see the file.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use': "apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our code is available under the Mozilla Public License.": "mpl",
    "Tarn is released under the GNU General Public License, version 2 or later.": "gpl",
    "This library is licensed under the GNU Lesser General Public License v3.": "lgpl",
    "The server is distributed under the GNU Affero General Public License.": "agpl",
    "Photo by A. Vell, licensed under CC BY 4.0.": "cc-by",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "cc-by-sa",
    "These notes are licensed under CC BY-NC-SA 4.0.": "cc-by-nc",
    "The essay is released under CC BY-ND 4.0": "cc-by-nd",
    "The data set is released under CC0.": "public-domain",
    "© 2019 Velmora Press. All Rights Reserved.": "proprietary",
    "Licensed under the Zorblatt License, Version 2.0.": "unknown",
    "She studied at MIT and lost her driving license.": "unknown",
    "The Apache helicopter flew under the bridge.": "unknown",
    "We reserved a table and argued about the rights of all.": "unknown",
}
SAMPLE_NOTICES = {
    "GNU General Public License": "gpl",
    "All rights reserved": "proprietary",
    "CC BY-NC 4.0": "cc-by-nc",
    "the MIT License": "mit",
    "the Apache License": "apache",
}
STANDARD_TEXTS = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software'
    " without restriction.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the"
    " terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_licence_model(queries.read_table(spark, corpus_dir, "documents"))


def test_classifies_held_out_notices_and_labels_near_misses_unknown(spark, model):
    rows = [
        (n, f"A title\n\n{text}\nThe end.") for n, text in enumerate(HELD_OUT_NOTICES)
    ]
    actual = scan_licences(documents(spark, rows), model).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.licence for row in actual))) == HELD_OUT_NOTICES
    )
    assert {row.paragraph for row in actual} == {2, None}


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs_df = documents(
        spark, [(1, "Redistribution and use in source and binary forms, with or")]
    )
    assert sort_rows(find_notices(docs_df, model).select("family", "confirmed")) == [
        ("bsd", False)
    ]


@pytest.mark.parametrize("lead", ["", "Page {}. "])
def test_detects_notices_with_high_document_frequency(spark, lead):
    rng = random.Random(3)
    footers = [
        "Text is available under CC BY-SA 3.0",
        "Distributed under the GPL",
        "The end",
    ]
    rows = [
        (n, f"{generate_text(rng, 20)}\n{lead.format(n)}{footers[n % 3]}")
        for n in range(300)
    ]
    docs_df = documents(spark, rows)
    result_df = scan_licences(docs_df, train_licence_model(docs_df)).select(
        "doc_id", "licence"
    )
    assert sort_rows(result_df) == sort_rows(
        (n, ["cc-by-sa", "gpl", "unknown"][n % 3]) for n in range(300)
    )


def test_confirms_wrapped_notices_at_any_width(spark, model):
    rows, expected = [], []
    for family, text in STANDARD_TEXTS.items():
        for width in (20, 40, *range(70, 81)):
            for line_break in ("\n", "\r\n * "):
                lines = ["All rights reserved", *textwrap.wrap(text, width)]
                expected.append((len(rows), [family, "proprietary"]))
                rows.append((len(rows), line_break.join(lines)))
    result_df = scan_licences(documents(spark, rows), model).select(
        "doc_id", "families"
    )
    assert sort_rows(result_df) == sort_rows(expected)


def test_handles_edge_case_long_and_dual_licensed_documents(spark, model):
    dual_licensed_text = "Released under the MIT License.\nAll rights reserved."
    long_text = f"{generate_text(random.Random(1), 200_000)}. All rights reserved."
    rows = [
        *EDGE_CASE_ROWS,
        (1, dual_licensed_text),
        (1, dual_licensed_text),
        (2, long_text),
        (3, "All rights reserved\n" * 3),
    ]
    results_by_id = {
        row.doc_id: row
        for row in scan_licences(documents(spark, rows), model).collect()
    }
    assert set(results_by_id) == {doc_id for doc_id, _ in rows}
    families = {
        doc_id: row.families
        for doc_id, row in results_by_id.items()
        if row.licence != "unknown"
    }
    assert families == {
        1: ["mit", "proprietary"],
        2: ["proprietary"],
        3: ["proprietary"],
    }
    assert results_by_id[3].paragraph == 0


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, train_licence_model(empty_df)).count() == 0


def test_scans_sample_corpus_without_python_workers(spark, corpus_dir, model):
    result_df = scan_licences(queries.read_table(spark, corpus_dir, "documents"), model)
    families_by_id = dict(result_df.select("doc_id", "families").collect())
    for doc_id, text in stored_rows(corpus_dir, "documents", "doc_id", "text"):
        expected = {
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        }
        assert set(families_by_id[doc_id]) == expected, text[-200:]
    assert not uses_python_workers(result_df)
