from collections import Counter

from evenbooks.llm.learning import sample_by_hash
from evenbooks.session import create_local_df
from tests.support.compare import rows


def test_sample_is_independent_of_row_order_for_duplicate_keys(spark):
    input_rows = [(n, text) for n in range(40) for text in ("a", "c", "b")]
    forward, backward = (
        sorted(
            rows(
                sample_by_hash(
                    create_local_df(spark, ordered_rows, "doc_id bigint, text string"),
                    10,
                    ["doc_id"],
                )
            )
        )
        for ordered_rows in (input_rows, input_rows[::-1])
    )
    assert forward == backward
    assert [row.text for row in forward] == ["c"] * 10


def test_stratified_sample_keeps_all_rows_of_rare_stratum(spark):
    df = create_local_df(
        spark,
        [(n, "rare" if n < 5 else "usual") for n in range(1_000)],
        "doc_id bigint, lang string",
    )
    sample_df = sample_by_hash(df, 50, ["doc_id"], stratum="lang")
    assert Counter(row.lang for row in rows(sample_df)) == {"rare": 5, "usual": 45}
