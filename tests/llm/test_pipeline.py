"""End-to-end test of the corpus pipeline. The toxic term is a made-up word."""

import numpy as np

import corpus_pipeline
from evenbooks.session import create_local_df
from tests.llm.corpus import documents, prose
from tests.support.compare import rows

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe"),
    "bb": ("sch", "ung", "ei", "tz", "ver"),
}


def test_pipeline_filters_and_deduplicates_then_packs_all_remaining_tokens(
    spark, tmp_path, library_ids
):
    clean = [
        (n, prose(n, 60 + 10 * n, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    toxic = [
        (n, f"{prose(n, 40, SYLLABLES['aa'])} grubnik", "aa") for n in range(100, 115)
    ]
    unknown_language = [
        (200, None, None),
        (201, "12 34 56", "aa"),
        (202, "漢字かな交じり文です", None),
    ]
    duplicates = [(300, clean[5][1], "bb"), (301, f"{clean[6][1]} ka", None), clean[7]]
    docs = documents(
        spark, clean + toxic + unknown_language + duplicates, ", lang string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n >= 100)) for n in [*range(40), *range(100, 110)]]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    token_ids_by_doc = {}
    for piece in sorted(rows(corpus_pipeline.run(spark, str(tmp_path)))):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {doc_id: library_ids(text) for doc_id, text, _ in clean}
