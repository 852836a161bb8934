"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_foreign_columns(spark, workdir):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghijklm", k=draw.randint(2, 8)))
    clean = [" ".join(word() for _ in range(90)).capitalize() + "." for _ in range(60)]
    junk = ["### " * 100, "buy now " * 90]
    texts = clean + [clean[0], clean[1] + " more"] + junk
    rows = spark.createDataFrame([(i, t, "one source") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    # names that the stages use for columns of their own
    rows = rows.withColumns({c: F.col("doc_id") * 2 for c in ("quality", "bucket", "size", "n_words")})
    rows.write.parquet(f"{workdir}/documents.parquet")
    found = corpus_pipeline.run(spark, workdir).collect()
    ids = {r.doc_id for r in found}
    assert len(ids & set(range(60))) >= 55 and not ids & set(range(60, 64))
    assert all(r.quality == r.bucket == r.size == r.n_words == 2 * r.doc_id and r.decoded == texts[r.doc_id] for r in found)
