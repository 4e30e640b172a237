"""The corpus pipeline end to end, over small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


@pytest.mark.parametrize("case", ["plain", "extra columns", "empty"])
def test_pipeline(spark, scratch_dir, case):
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    good = lambda: " ".join(rng.choice(words, 80)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choice(words, 30))
    rows = [(i, (good if i % 3 else bad)(), "xx", f"s{i % 4}") for i in range(300)]
    passage = good()
    # A near copy, a repeated row, a benchmark passage, and rows without text or id.
    rows += [(400, f"{rows[1][1]} more", "xx", "s1"), rows[2], (401, passage, None, None), (402, None, "xx", "s0"), (None, good(), "xx", "s0")]
    table = spark.createDataFrame(rows if case != "empty" else [], "doc_id long, text string, lang string, source string")
    if case == "extra columns":
        table = table.selectExpr("*", "1 as repeat", "2 as times", "3 as kept", "4 as row", "5 as text_key")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()]
    if case == "empty":
        assert not ids
    else:
        # Weights leave part of some sources out of the mix.
        assert set(ids) <= {i for i in range(300) if i % 3} | {None}
        assert len(set(ids)) > 80
