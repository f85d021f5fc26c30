"""The whole way from documents to packed sequences, on a small table."""

from collections import defaultdict

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept, sizes = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, sf0001), "pipeline_test")
        assert kept.columns == docs.columns
        sizes.append(kept.count())
    assert sizes[1] >= 0.9 * docs.where("text rlike '[a-z]'").count()  # documents in a known language stay
    assert sizes[0] >= sizes[1] > sizes[2] >= sizes[3] > 0  # there are copies

    packed = corpus_pipeline.sequences(spark, kept, sf0001).collect()
    places = defaultdict(list)
    for row in packed:
        assert row["length"] == len(row["ids"])
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= 1.1 * sum(r["length"] for r in packed) / 1024 + 1
