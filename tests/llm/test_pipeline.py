"""The corpus pipeline from end to end on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up texts: ``vrokk`` marks toxic ones, ids from 200 are copies, near copies and a leaked benchmark item."""
    rng = random.Random(4)
    prose = [" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(120)]
    rows = [(k, text + (" vrokk" * 3 if k % 4 == 0 else ""), "en", f"s{k % 3}", 0) for k, text in enumerate(prose)]
    item = "what is the made up answer to this one question of the made up test"
    rows += [(200, prose[1], "en", "s1", 0), (201, prose[2] + " more", "en", "s1", 0), (202, item, "en", "s0", 0)]
    rows += [(203, None, "en", None, 0), (None, "a text without an id", "en", "s0", 0)]
    rows.append((204, "a very long text " * 100_000, "en", "s2", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = ["score", "kept", "keep_id", "group_size", "text_sha256", "text_md5", "component_id", "size", "taken", "document"]
    docs = docs.withColumns({name: F.lit(name) for name in clashing})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(120)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= {k for k in range(120) if k % 4} | {204, None}
    sizes = {r.doc_id: (r.size, r.taken) for r in out}
    assert len(sizes) > 80 and all(0 < taken <= 2 * size for size, taken in sizes.values())
