"""Edited license notices and word mixtures that are none; all texts are made up for the test."""

import pytest

from motionlab.llm.licenses import NOTICES, scan_licenses

BSD = "redistribution and use in source and binary forms with or without modification are permitted"


def labels(spark, texts, **templates):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in scan_licenses(table, **templates).orderBy("doc_id").collect()]


def test_notices_need_their_words_in_order(spark):
    mixed = "use in source and use in binary forms and binary x with or x without modification x or without"
    edited = BSD.replace("binary forms", "compiled binary forms").replace("are permitted", "is allowed")
    broken = "redistribution and use in source and binary. " + BSD.replace("source", "sources")
    assert labels(spark, [mixed, BSD, f"Intro. {edited.upper()}!", broken, "with or " * 500, " ".join(reversed(BSD.split()))]) == ["", "bsd-text", "bsd-text", "bsd-text", "", ""]
    assert labels(spark, [*NOTICES]) == [",".join(sorted({label, *base})) for label, base in zip(NOTICES.values(), (["gpl"], ["apache"], ["cc-by"], ["mit"], [], []))]


def test_own_templates(spark):
    own = {"names": {"zlib license": "zlib"}, "notices": {"free for any use by anyone at all": "free-text"}}
    assert labels(spark, ["the zlib License", "free for any use by anyone", "MIT license", None], **own) == ["zlib", "free-text", "", ""]
    with pytest.raises(ValueError):
        labels(spark, ["a"], names={"single": "x"})
