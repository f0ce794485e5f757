"""Normalization of every ledger's records to a standard transaction schema."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.functions.amounts import is_malformed, parse_amount
from evenbooks.functions.identifiers import (
    extract_account_bin,
    format_tax_id,
    short_id,
    strip_leading_zeros,
)
from evenbooks.functions.times import (
    parse_event_time,
    split_compact_timestamp,
    split_dayfirst_timestamp,
)
from evenbooks.schema import DATE
from evenbooks.sources.ledgers import (
    BANK_RECORD_LAYOUT,
    CLEARING_LAYOUT,
    PROCESSOR_LAYOUT,
    Layout,
    Ledger,
)
from evenbooks.sources.tables import Tables, union_all

PARTY_FIELDS = (
    "origin_account",
    "destination_account",
    "origin_rut",
    "destination_rut",
)


def _clearing_fields() -> dict[str, Column]:
    txn_date, txn_time = split_compact_timestamp("txn_timestamp")
    return {
        "bin": extract_account_bin("destination_account"),
        "origin_account": strip_leading_zeros("origin_account"),
        "destination_account": strip_leading_zeros("destination_account"),
        "origin_rut": format_tax_id(F.col("origin_rut")),
        "destination_rut": format_tax_id(F.col("destination_rut")),
        "transaction_date": txn_date,
        "transaction_time": txn_time,
        "response_code": F.col("response_code"),
    }


def _processor_fields() -> dict[str, Column]:
    txn_date, txn_time = split_dayfirst_timestamp("purge_date")
    return {
        "origin_account": strip_leading_zeros("from_acc"),
        "transaction_date": txn_date,
        "transaction_time": txn_time,
    }


def _bank_record_fields() -> dict[str, Column]:
    passthrough_fields = {
        name: F.col(name)
        for name in ("transaction_date", "transaction_time", "response_code")
    }
    return {"origin_rut": format_tax_id(F.col("rut")), **passthrough_fields}


_FIELD_BUILDERS_BY_LAYOUT = {
    CLEARING_LAYOUT: _clearing_fields,
    PROCESSOR_LAYOUT: _processor_fields,
    BANK_RECORD_LAYOUT: _bank_record_fields,
}


@cache
def standard_fields(layout: Layout) -> Mapping[str, Column]:
    """Map each standard field to its expression over a staging row. Fields missing from the layout are null.

    ``trace`` is the raw ID. An unparseable amount is null and flagged as ``malformed``,
    so each job can decide whether to fail, quarantine the record or continue.
    """
    trace = F.col(layout.id_field)
    amount = F.col(layout.amount_field)
    layout_fields = _FIELD_BUILDERS_BY_LAYOUT[layout]()
    return {
        DATE: F.col(DATE),
        "trace": trace,
        "id": strip_leading_zeros(trace),
        "short_id": short_id(trace),
        "amount": parse_amount(amount),
        "malformed": is_malformed(amount),
        **dict.fromkeys(
            ("bin", *PARTY_FIELDS, "response_code"), F.lit(None).cast("string")
        ),
        **layout_fields,
        "event_time": parse_event_time(
            layout_fields["transaction_date"], layout_fields["transaction_time"]
        ),
    }


def normalize(
    staging_df: DataFrame, ledger: Ledger, *columns: str | Column
) -> DataFrame:
    """Select standard fields by name from a staging table, passing column expressions through unchanged.

    ``source`` and ``table_name`` identify the ledger that the rows come from.
    """
    fields = {
        "source": F.lit(ledger.label),
        "table_name": F.lit(ledger.table),
        **standard_fields(ledger.layout),
    }
    return staging_df.select(
        *(
            fields[column].alias(column) if isinstance(column, str) else column
            for column in columns
        )
    )


def normalize_all(
    staging: Tables, ledgers: Iterable[Ledger], *columns: str | Column
) -> DataFrame:
    """Apply :func:`normalize` to each ledger's staging table and union the results."""
    return union_all(
        normalize(staging[ledger.table], ledger, *columns) for ledger in ledgers
    )


def with_event_time(records_df: DataFrame) -> DataFrame:
    """Add ``event_time`` to standard transactions. It is derived late to reduce shuffle size."""
    return records_df.withColumn(
        "event_time",
        parse_event_time(F.col("transaction_date"), F.col("transaction_time")),
    )
