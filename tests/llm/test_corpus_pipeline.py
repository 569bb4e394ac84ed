"""The whole way from stored documents to token files, each stage on what the one before it kept."""

import corpus_pipeline
from trapline.llm.tables import read
from trapline.session import stored


def test_stages_hand_on_documents(spark, small):
    docs = read(spark, small, "documents")
    columns, counts = docs.columns, {"documents": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, small), "stage")
        counts[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.select("doc_id").exceptAll(before.select("doc_id").union(before.select("doc_id")).union(before.select("doc_id"))).count() == 0
    assert counts["documents"] > counts["toxicity"] > counts["near duplicates"] >= counts["benchmark decontamination"] > 0.5 * counts["toxicity"]
    assert counts["token files"] == counts["source mixing"]
