"""Token totals, licence notices and quotations, on small invented texts."""

import os

import pyarrow as pa
import pytest

from dockflow.llm.licences import NOTICES, _scanned, find_notices
from dockflow.llm.quotations import link_quotations
from dockflow.llm.token_counts import commit_changes, token_totals

CHANGES = "text string, source string, lang string, sign int"


def test_token_totals_follow_signed_changes(spark, tmp_out):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    first = spark.createDataFrame([("hello world", "a", "en", 1), ("hello", "a", "en", 1), (None, "b", None, 1),
                                   ("word " * 60_000, "long", "en", 1)], CHANGES)
    assert token_totals(spark, tmp_out).collect() == []
    assert commit_changes(first, tmp_out, "1", path)
    assert not commit_changes(first, tmp_out, "1", path)
    totals = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(spark, tmp_out).collect()}
    assert totals.pop(("long", "en"))[0] == 1
    assert totals == {("a", "en"): (2, 3), ("b", None): (1, 0)}
    # "hello" is revised to "hello world", and the document of source b goes.
    second = spark.createDataFrame([("hello", "a", "en", -1), ("hello world", "a", "en", 1), (None, "b", None, -1)], CHANGES)
    assert commit_changes(second, tmp_out, "2", path)
    now = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(spark, tmp_out).collect()}
    alone = os.path.join(tmp_out, "alone")
    commit_changes(spark.createDataFrame([("hello world", "a", "en", 2)], CHANGES), alone, "1", path)
    assert now[("a", "en")] == tuple(token_totals(spark, alone).select("documents", "tokens").first())
    assert ("b", None) not in now


def test_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT license. More."), (2, None), (3, ""),
            (4, "licensed under the Apache public License, version 2.0"), (5, "under the weather"),
            (6, "Released under the MIT License. " * 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.notice, r.first_word, r.last_word) for r in find_notices(docs).collect())
    assert got == [(1, "MIT", 2, 6), (4, "Apache-2.0", 0, 8), (6, "MIT", 0, 4), (6, "MIT", 5, 9)]
    assert find_notices(docs, {}).collect() == find_notices(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text,notice", [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3 or later", "GPL-3.0"),
    ("GNU General Public License, version 3", "GPL-3.0"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("Licensed under CC BY 3.0", None),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0 by name"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0 by name"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", "LGPL-library"),
    (NOTICES["BSD-2-Clause"], "BSD-2-Clause"), (NOTICES["BSD-3-Clause"], "BSD-3-Clause"), (NOTICES["MIT-text"], "MIT-text"),
    ("word " * 60_000 + NOTICES["ISC"], "ISC"), ("Permission is granted to nobody", None)])
def test_licences_are_told_apart(text, notice):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    got = [name for found in _scanned(NOTICES, 0.8)(iter([batch])) for name in found.column("notice").to_pylist()]
    assert got == [notice] * (notice is not None)


def test_quotations(spark):
    # Made-up mail for this test.
    rows = [(1, 0, "Shall we meet?\n\nAt noon."), (1, 1, "> shall we\n> meet?\nYes."), (1, 2, "no quote"),
            (1, 3, ">> Shall we meet?\n> Yes.\nGood."), (1, 4, "> At  noon.\nToo late"), (1, 5, None), (1, 6, ""),
            (2, 0, "> Yes.\nelsewhere"), (None, 1, "> Yes.")]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string")
    got = {(r.conv_id, r.turn): (r.parent, r.root, r.depth, r.text) for r in link_quotations(messages).collect()}
    assert got == {
        (1, 0): (None, 0, 0, "Shall we meet?\n\nAt noon."), (1, 1): (0, 0, 1, "Yes."), (1, 2): (None, 2, 0, "no quote"),
        (1, 3): (1, 0, 2, "Good."), (1, 4): (0, 0, 1, "Too late"), (1, 5): (None, 5, 0, None), (1, 6): (None, 6, 0, ""),
        (2, 0): (None, 0, 0, "elsewhere"), (None, 1): (None, 1, 0, "")}
    assert link_quotations(messages.limit(0)).collect() == []


def test_quotations_of_single_lines_and_sentences(spark):
    # Made-up messages.
    rows = [(1, 0, "Other news."), (1, 1, "The red door is\nopen at nine. The blue\none stays shut."),
            (1, 2, "> open at nine. The blue\nGood."), (1, 3, "> The red door\n> is open at nine.\nThanks."),
            (1, 4, "> The red door is\nSince when?\n> open at nine. The blue\nFine."), (1, 5, "> never said\nNo.")]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string")
    got = {r.turn: r.parent for r in link_quotations(messages).collect()}
    assert got == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: None}


def test_repeated_messages_keep_their_lines_apart(spark):
    # Made-up messages: the first one exists twice, with different texts.
    rows = [(1, 0, "the red door is\nopen all day"), (1, 0, "another text\nof the same turn"),
            (1, 1, "> the red door is open all day\nthanks"), (1, 2, "> another text of the same turn\nyes")]
    got = link_quotations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string")).collect()
    assert {(r.turn, r.parent) for r in got} == {(0, None), (1, 0), (2, 0)} and len(got) == 4
