"""Tests for daily matching, using hand-written records with known expected results."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from evenbooks.operators.matching import classify
from evenbooks.plans.flows import DEFAULT_BANK, Bank, Flow, Side, parse_settings
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.session import create_local_df
from evenbooks.sources.ledgers import LEDGERS, SCTEF
from evenbooks.sources.tables import TableFolder
from tests.support.compare import assert_same_rows, rows
from tests.support.records import (
    DAY,
    NEXT_DAY,
    OUTGOING,
    PAYMENT,
    PAYMENT_ACCOUNT,
    TEST_PAYER,
    bank_record,
    original,
    posting,
    reversal,
    make_staging_tables,
)

MATCHED = "SCTEF MATCHED EBRA"
UNPOSTED = "EBRA NOT MATCHED SCTEF"
UNCLEARED = "SCTEF NOT MATCHED EBRA"
OUTGOING_FIELDS = {"proc_code": "111123"}


@pytest.fixture
def statuses(spark):
    def reconcile(*records, **options):
        detail_df = Reconciliation(
            make_staging_tables(spark, *records), **options
        ).detail()
        return Counter((row.id, row.status) for row in rows(detail_df))

    return reconcile


@pytest.mark.parametrize("resequence", [False, True])
def test_classifies_all_small_combinations_of_originals_reversals_and_postings(
    spark, resequence
):
    expected = []
    for counts in product(range(5), repeat=3):
        originals, reversals, postings = (range(1, count + 1) for count in counts)
        unreversed = [rn for rn in originals if rn not in reversals]
        match_rn = {
            rn: position if resequence else rn
            for position, rn in enumerate(unreversed, 1)
        }
        for rn in originals:
            outcome = (
                "reversed"
                if rn not in match_rn
                else "matched" if match_rn[rn] in postings else "break"
            )
            expected.append((str(counts), "primary", rn, outcome))
        for rn in reversals:
            expected.append(
                (
                    str(counts),
                    "reversal",
                    rn,
                    "applied" if rn in originals else "orphan",
                )
            )
        for rn in postings:
            expected.append(
                (
                    str(counts),
                    "counterpart",
                    rn,
                    "matched" if rn in match_rn.values() else "break",
                )
            )
    expected += [
        (None, "primary", 1, "break"),
        (None, "reversal", 1, "orphan"),
        (None, "counterpart", 1, "break"),
    ]
    records_df = create_local_df(
        spark, [row[:2] for row in expected], "key string, side string"
    )
    assert_same_rows(
        classify(records_df, ["key"], [], resequence).drop("link"), expected
    )


def test_detail_and_summary_report_match_and_break(spark):
    reconciliation = Reconciliation(
        make_staging_tables(spark, original(), posting(), bank_record(4712, 9900))
    )
    parties = ("12345678", "11122201", "11111111-1", "22222222-2")
    unmatched_status = "RDAP 1172 NOT MATCHED EBRA"
    assert_same_rows(
        reconciliation.detail(),
        [
            ("4711", 25000, *parties, "20251001", "1430", DAY, MATCHED, "INCOMING EFT"),
            (
                "4712",
                9900,
                None,
                None,
                None,
                None,
                "20251001",
                "143005",
                DAY,
                unmatched_status,
                "INCOMING PAYMENTS",
            ),
        ],
    )
    assert_same_rows(
        reconciliation.summary(),
        [
            ("INCOMING EFT", DAY, status, 1, 25000)
            for status in ("EBRA", "APPROVED EBRA TOTAL", "SCTEF", MATCHED)
        ]
        + [
            ("INCOMING PAYMENTS", DAY, status, 1, 9900)
            for status in ("RDAP 1172", unmatched_status)
        ],
    )


def test_retry_after_reversal_matches_only_when_resequenced(statuses):
    retry_records = (original(1), original(1), reversal(1), posting(1))
    assert statuses(*retry_records) == {("1", UNPOSTED): 1, ("1", UNCLEARED): 1}
    assert statuses(*retry_records, resequence=True) == {("1", MATCHED): 1}


@pytest.mark.parametrize(("resequence", "account"), [(False, "2"), (True, "1")])
def test_unreversed_original_is_paired_with_its_matched_posting(
    spark, resequence, account
):
    retry_records = (
        original(),
        original(),
        reversal(),
        posting(from_acc="1"),
        posting(from_acc="2"),
    )
    (pair,) = rows(
        Reconciliation(
            make_staging_tables(spark, *retry_records), resequence=resequence
        ).pairs("origin_account")
    )
    assert (pair.rn, pair.counterpart_origin_account) == (2, account)


def test_earliest_original_is_matched_first(spark):
    early = original(txn_timestamp="202510010900")
    late = original(txn_timestamp="202510011000")
    detail_df = Reconciliation(
        make_staging_tables(spark, late, early, posting())
    ).detail()
    assert {row.transaction_time: row.status for row in rows(detail_df)} == {
        "0900": MATCHED,
        "1000": UNPOSTED,
    }


def test_null_ids_never_match_but_all_zero_ids_do(statuses):
    actual = statuses(
        original(None), reversal(None), posting(None), original(0), posting(0)
    )
    assert actual == {(None, UNPOSTED): 1, (None, UNCLEARED): 1, ("", MATCHED): 1}


def test_records_do_not_match_across_dates_or_flows(statuses):
    actual = statuses(
        original(1),
        posting(1, day=NEXT_DAY),
        original(2),
        posting(2, **OUTGOING_FIELDS),
    )
    assert actual == {
        ("1", UNPOSTED): 1,
        ("1", UNCLEARED): 1,
        ("2", UNPOSTED): 1,
        ("2", UNCLEARED): 1,
    }


def test_out_of_scope_records_are_filtered_out(statuses):
    assert not statuses(
        original(1, response_code="051"),
        original(2, reference="PAGO"),
        original(3, destination_account=PAYMENT_ACCOUNT),
        original(4, destination_account=None),
        original(5, destination_bank=None),
        posting(6, proc_code="999999"),
    )


def test_outgoing_transfer_to_payment_bin_cannot_be_reversed(statuses):
    fields = {**OUTGOING, "destination_account": PAYMENT_ACCOUNT}
    assert statuses(
        original(1, **fields), reversal(1, **fields), posting(1, **OUTGOING_FIELDS)
    ) == {("1", MATCHED): 1}


def test_test_trace_id_from_any_date_excludes_outgoing_originals_but_not_postings(
    statuses,
):
    records = (
        original(1, **OUTGOING),
        posting(1, **OUTGOING_FIELDS),
        original(2, **OUTGOING),
        original(None, **OUTGOING),
    )
    expected_unfiltered = {("1", MATCHED): 1, ("2", UNPOSTED): 1, (None, UNPOSTED): 1}
    padded_payer = {**TEST_PAYER, "origin_rut": "000" + TEST_PAYER["origin_rut"]}
    assert (
        statuses(*records, original(1, day=NEXT_DAY, **padded_payer), dates=[DAY])
        == expected_unfiltered
    )
    expected_filtered = {("1", UNCLEARED): 1, ("2", UNPOSTED): 1}
    assert (
        statuses(*records, original(1, day=NEXT_DAY, **TEST_PAYER), dates=[DAY])
        == expected_filtered
    )
    assert statuses(
        *records, original(None, day=NEXT_DAY, **TEST_PAYER), dates=[DAY]
    ) == {("1", UNCLEARED): 1}


def test_payments_match_on_serial_number_regardless_of_bank_response_code(statuses):
    actual = statuses(
        original(770000000012, **PAYMENT), bank_record(12, response_code="051")
    )
    assert actual == {("12", "RDAP 1172 MATCHED EBRA"): 1}


def test_internal_payment_has_payer_tax_id_only_when_matched(spark):
    records = [posting(n, proc_code="333123") for n in (1, 2)] + [
        bank_record(n, internal=True) for n in (1, 3)
    ]
    detail_df = Reconciliation(make_staging_tables(spark, *records)).detail()
    assert {row.id: row.origin_rut for row in rows(detail_df)} == {
        "1": "11111111-1",
        "2": None,
        "3": None,
    }


def test_results_are_independent_of_row_order_and_date_batching(spark, data_dirs):
    staging = TableFolder(spark, data_dirs["tangled"])
    full_run = Reconciliation(staging)
    table_names = [ledger.table for ledger in LEDGERS]
    shuffled_tables = {
        name: staging[name].repartition(3).sortWithinPartitions(F.rand(1))
        for name in table_names
    }
    dates = sorted(full_run.business_dates())
    batch_results = [
        rows(Reconciliation(shuffled_tables, dates=batch).detail())
        for batch in (dates[:4], dates[4:])
    ]
    assert_same_rows(full_run.detail(), batch_results[0] + batch_results[1])


def test_custom_bank_and_flow_are_configurable_through_settings(statuses):
    refund_flow_config = {
        "name": "O'Higgins refunds",
        "primary": {
            "ledger": "sctef_raw",
            "scope": "proc_code = '444'",
            "label": "ASKED",
        },
        "counterpart": {
            "ledger": "sctef_raw",
            "scope": "proc_code = '555'",
            "label": "PAID",
        },
    }
    bank, flows = parse_settings(
        {
            "bank": {"code": "0099", "incoming_codes": ["7"]},
            "flows": [refund_flow_config],
        }
    )
    assert bank == Bank(code="0099", incoming_codes=("7",))
    records = [original(1, destination_bank="0099"), posting(1, proc_code="7")]
    records += [posting(2, proc_code="444"), posting(2, proc_code="555")]
    assert statuses(*records, flows=flows) == {
        ("1", MATCHED): 1,
        ("2", "PAID MATCHED ASKED"): 1,
    }


def test_duplicate_side_labels_or_flow_names_raise():
    with pytest.raises(ValueError, match="different labels"):
        Flow("twice", primary=Side(SCTEF), counterpart=Side(SCTEF))
    with pytest.raises(ValueError, match="own name"):
        Reconciliation({}, [DEFAULT_BANK.incoming_eft(), DEFAULT_BANK.incoming_eft()])
