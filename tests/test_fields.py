"""The fields that raw documents hold, found without a declared schema."""

import json

from dockflow.sources.fields import document_fields


def found(spark, folder, texts, **options):
    spark.createDataFrame([(t,) for t in texts], "body string").repartition(2).write.text(folder)
    return {r.field_path: (r.type, r.documents) for r in document_fields(spark, folder, multi_line=False).collect()}


def test_types_and_counts(spark, tmp_out):
    # Made-up documents with fields of every kind.
    texts = [json.dumps(d) for d in (
        {"a": 1, "whole": 2.0, "never": None, "data": {"s": [{"id": 1, "n": None}, {"id": None, "n": "x"}], "e": []}},
        {"a": 2, "A": "case", "whole": 3, "flag": True, "data": {"s": [{"id": None}], "e": [None]}},
        {"a": None, "mixed": 1, "grid": [[1, 2.5], []], "data": None, "dot.ted name": 1},
        {"a": 3, "mixed": "text", "big": 12345678901234567890123, "data": {"s": []}})]
    assert found(spark, f"{tmp_out}/documents", texts) == {
        "a": ("bigint", 3), "A": ("string", 1), "whole": ("double", 2), "never": ("string", 0), "flag": ("string", 1),
        "mixed": ("string", 2), "grid[][]": ("double", 1), "dot.ted name": ("bigint", 1), "big": ("bigint", 1),
        "data.s[].id": ("bigint", 1), "data.s[].n": ("string", 1), "data.e[]": ("string", 0)}


def test_text_that_is_not_json_and_no_documents(spark, tmp_out):
    assert found(spark, f"{tmp_out}/broken", ['{"a": 1}', '{"a": ']) == {"a": ("bigint", 1), "_corrupt_record": ("string", 1)}
    assert found(spark, f"{tmp_out}/none", []) == {}
