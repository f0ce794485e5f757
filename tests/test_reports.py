"""Tests for the report files written to disk."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.schema import DATE, DETAIL_SCHEMA, FLOW, to_ddl
from evenbooks.session import create_local_df
from tests.support.compare import assert_same_rows, get_physical_plan, rows
from tests.support.records import (
    BOM,
    DAY,
    NEXT_DAY,
    bank_record,
    original,
    posting,
    reversal,
    make_staging_tables,
)

HEADER = ",".join(DETAIL_SCHEMA)
DAILY_REPORT_NAME = f"DETAIL_INCOMING_EFT_{DAY}.csv"


def read_csv_records(folder):
    parts = (
        part.read_bytes().decode("utf-8-sig").splitlines(keepends=True)
        for part in folder.glob("part-*")
    )
    return [record for part in parts for record in csv.DictReader(part)]


def store_accounts(store, accounts):
    detail_rows = [
        ("1", 5, account, *[None] * 5, DAY, "SOME STATUS", "INCOMING EFT")
        for account in accounts
    ]
    store.detail.replace(
        create_local_df(store.spark, detail_rows, to_ddl(DETAIL_SCHEMA)), [DAY]
    )
    return detail_rows


def test_clustered_detail_is_already_sorted_by_partition_columns(spark):
    records = [
        make_record(n, day=day)
        for make_record in (original, posting, bank_record)
        for n in (1, 2)
        for day in (DAY, NEXT_DAY)
    ]
    reconciliation = Reconciliation(make_staging_tables(spark, *records, reversal(1)))
    sorted_df = reconciliation.detail(clustered=True).sortWithinPartitions(DATE, FLOW)
    assert get_physical_plan(sorted_df).count("Sort [") == 2
    assert_same_rows(sorted_df, reconciliation.detail())
