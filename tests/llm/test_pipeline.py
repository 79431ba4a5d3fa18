import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, make_docs, odd_texts, prose, tmp_path):
    item = prose(900, 40)
    texts = odd_texts + [prose(i, 150) for i in range(20, 80)] + [
        prose(20, 150) + " end",  # nearly the first of those
        f"{prose(901, 60)} {item} {prose(902, 60)}"]  # holds a benchmark item
    docs = make_docs(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(12, 40)] + [(1, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("x", item), ("y", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality_classifier", "near_duplicates", "decontamination", "source_mixing"):
        kept = stages[name](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert stages[name](spark, docs.limit(0), str(tmp_path)).count() == 0
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    found = {r.doc_id for r in rows}
    assert {len(texts) - 1, len(texts), 6} & found == set()  # two near copies and the benchmark item
    # Sources without a cap keep nearly all documents; a few fall to the end of the mixture.
    assert len(found & set(range(12, 72))) > 50
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
