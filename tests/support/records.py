"""Test data builders for staging rows and feed files. All accounts, names and tax IDs are synthetic."""

from datetime import date
from pathlib import Path

from evenbooks.schema import DATE, to_ddl
from evenbooks.session import create_local_df
from evenbooks.sources.ledgers import EBRA, EBRV, LEDGERS, RDAP_1172, RDAP_1178, SCTEF

DAY = date(2025, 10, 1)
NEXT_DAY = date(2025, 10, 2)
HEADER = "RRN;TXN AMT;PROC_CODE;FROM_ACC;PURGE DATE;TRANSDTIME"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

PLAIN_ACCOUNT = "00000000000011122201"
PAYMENT_ACCOUNT = "00000000000094573201"
OUTGOING = {"origin_bank": "0051", "destination_bank": "0012", "reference": "TEF SAL"}
PAYMENT = {"reference": "PAGO", "destination_account": PAYMENT_ACCOUNT}
TEST_PAYER = {
    "origin_rut": "254568785",
    "origin_account": "645459783214",
    "origin_name": "CMT",
}


def _zero_pad(value, width):
    return str(value).zfill(width) if isinstance(value, int) else value


def original(trace=4711, amount=25000, day=DAY, **fields):
    """Build a clearing log record for an approved incoming transfer."""
    return EBRA, {
        "trace_id": _zero_pad(trace, 12),
        "amount": _zero_pad(amount, 12),
        "txn_timestamp": f"{day:%Y%m%d}1430",
        "response_code": "000",
        "origin_account": "00000000000012345678",
        "destination_account": PLAIN_ACCOUNT,
        "reference": "TEF ENT",
        "origin_bank": "0012",
        "destination_bank": "0051",
        "origin_rut": "000111111111",
        "destination_rut": "000222222222",
        "origin_name": "SAMPLE SENDER",
        "message_type": "0210",
        "reference_2": "00000001",
        DATE: day,
        **fields,
    }


def reversal(*key, **fields):
    return EBRV, original(*key, **{"message_type": "0430", **fields})[1]


def posting(trace=4711, amount=25000, day=DAY, **fields):
    """Build a processor record for an incoming transfer."""
    return SCTEF, {
        "rrn": _zero_pad(trace, 12),
        "txn_amt": _zero_pad(amount, 1),
        "proc_code": "222123",
        "from_acc": "0012345678",
        "purge_date": f"{day:%d/%m/%Y} 14:30:05",
        "transdtime": f"{day:%Y%m%d}143005",
        DATE: day,
        **fields,
    }


def bank_record(trace=4711, amount=25000, day=DAY, internal=False, **fields):
    """Build a bank record for an incoming or internal payment."""
    return RDAP_1178 if internal else RDAP_1172, {
        "merchant_code": "1178" if internal else "1172",
        "transaction_date": f"{day:%Y%m%d}",
        "transaction_time": "143005",
        "sequence_no": _zero_pad(trace, 8),
        "rut": "00000000000111111111",
        "amount": _zero_pad(amount, 15),
        "accounting_date": f"{day:%Y%m%d}",
        "response_code": "000",
        DATE: day,
        **fields,
    }


def get_ledger_rows(ledger, records):
    return [
        tuple(row[name] for name in ledger.schema)
        for record_ledger, row in records
        if record_ledger == ledger
    ]


def make_staging_tables(spark, *records):
    """Build the five staging DataFrames from the given records, keyed by table name."""
    return {
        ledger.table: create_local_df(
            spark, get_ledger_rows(ledger, records), to_ddl(ledger.schema)
        )
        for ledger in LEDGERS
    }


def format_feed_line(record):
    ledger, row = record
    values = [row[name] or "" for name in ledger.layout.fields]
    if ledger.layout.delimited:
        return ";".join(values)
    return "".join(
        value[:width].ljust(width) for value, width in zip(values, ledger.layout.widths)
    )


def write_file(path: Path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_feeds(feed_dir: Path, days, *records):
    """Write all seven feed files for each day, putting the records in each ledger's first-cycle file."""
    for day in days:
        for ledger in LEDGERS:
            first_file, *other_files = ledger.file_names(day)
            lines = [
                format_feed_line(record)
                for record in records
                if record[0] == ledger and record[1][DATE] == day
            ]
            write_file(
                feed_dir / first_file, *([HEADER] if ledger == SCTEF else []), *lines
            )
            for name in other_files:
                write_file(feed_dir / name)
