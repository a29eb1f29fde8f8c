"""Quality scores: accuracy on held-out documents, shrinkage of sparse sites, and odd rows."""

import os

from pyspark.sql import functions as F

from shoplytics.llm.quality import document_quality, score_quality
from shoplytics.llm.tables import is_held_out


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = document_quality(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    held = out.filter(is_held_out()).join(labels, "doc_id")
    right = F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int"))
    assert all(r[1] > 0.9 for r in held.groupBy("quality").agg(right).collect())


def test_sites_shift_scores_and_sparse_ones_shrink(spark):
    """Made-up sites: one good, one bad, and one with a single document like those of the bad site."""
    prose, junk, unsure = "plain words in a line of text", "## || %% && ## || %%", "plain words ## || in %% a"
    rows = [(k, prose, "good") for k in range(200)] + [(k + 200, junk, "bad") for k in range(200)]
    rows += [(500, unsure, "good"), (501, unsure, "bad"), (502, unsure, "single"), (503, None, None), (None, "", "good")]
    rows += [(500, unsure, "good")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, host string, score string")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(400)], "doc_id long, quality int")
    out = score_quality(docs, labels, F.col("host"), F.lit(None).cast("string")).collect()
    assert len(out) == len(rows)
    score = {r.doc_id: r.score for r in out}
    assert score[500] > score[502] > score[501]
    assert all(0 <= r.score <= 1 for r in out)
    assert score_quality(docs, labels.limit(0), F.col("host"), F.col("host")).count() == len(rows)
    assert score_quality(docs.limit(0), labels, F.col("host"), F.col("host")).count() == 0
