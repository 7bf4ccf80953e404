"""The whole corpus pipeline on a small corpus with planted cases."""

import os

import pyarrow as pa

import corpus_pipeline
from eddy.llm.pieces import decode, read_vocabulary
from eddy.llm.queries import piece_model
from test_corpus_operators import QUESTION, edited, prose


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    """Made-up texts: 120 clean ones, junk, near copies of one text, a shared passage and a benchmark question."""
    passage = prose(60, 999)
    rows = [(k, prose(120, k), "en", "web") for k in range(120)]
    rows += [(200 + k, "#$%!! " * (60 + k), "en", "web") for k in range(10)]
    rows += [(300 + k, edited(prose(400, 777), 390 - k), "en", "web") for k in range(4)]
    rows += [(400 + k, f"{prose(80, 4000 + k)} {passage} {prose(80, 5000 + k)}", "en", "web") for k in range(3)]
    rows += [(500, f"{prose(80, 6000)} {QUESTION} {prose(80, 6001)}", "en", "web")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(k, int(k < 200), 0) for k, *_ in rows if k % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "pieces", "n_pieces", "exact"]
    rows_left = out.toArrow()
    decoded = decode(read_vocabulary(piece_model()), pa.array(rows_left["pieces"].to_pylist(), pa.list_(pa.int32())))
    texts = dict(zip(rows_left["doc_id"].to_pylist(), decoded.to_pylist()))
    before = {r[0]: r[1] for r in rows}
    assert {k for k in texts if k < 200} == set(range(120)) and all(texts[k] == before[k] for k in range(120))
    assert not {k for k in texts if 200 <= k < 300 or k == 500}
    assert len({k for k in texts if 300 <= k < 400}) == 1
    assert [passage in texts[400 + k] for k in range(3)] == [True, False, False]
