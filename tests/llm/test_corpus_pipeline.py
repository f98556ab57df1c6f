import corpus_pipeline


def test_copies_of_a_similarity_just_over_four_fifths_are_dropped(spark, rows):
    words = [f"w{k}" for k in range(104)]
    copy = [*words]
    copy[30] = copy[70] = "edited"  # 90 of 110 shingles in common
    far = [*words]
    far[20] = far[50] = far[80] = "changed"  # 85 of 115
    kept = corpus_pipeline.distinct_documents(spark, rows([" ".join(x) for x in (words, copy, far)]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
