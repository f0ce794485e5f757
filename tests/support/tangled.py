"""Generate a small dataset dense with edge cases. All data is synthetic and deliberately corrupted.

Values are sampled from small pools, so every side has duplicate keys and every rule encounters ties.
Nulls, empty strings, extreme amounts, invalid timestamps and malformed lines are injected throughout.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenbooks.functions.times import date_range
from evenbooks.schema import DETAIL_SCHEMA
from evenbooks.sources.ledgers import EBRA, EBRV, LEDGERS, RDAP_1178, SCTEF
from evenbooks.sources.tables import TABLE_SCHEMAS
from tests.support import records, records as made

DAYS = [
    date(2025, 8, 30),
    date(2025, 9, 7),
    *date_range(date(2025, 9, 28), date(2025, 10, 2)),
    date(2025, 10, 9),
]
SERIALS = [12, 12, 12, 12, 21, 112, 13, 2, 122, 0, 40]
AMOUNTS = [100, 100, 100, 100, 150, 50, 200, 250, 300]
EDGE_CASE_AMOUNTS = [
    "0",
    "-100",
    "+100",
    " 150\t",
    "201",
    str(2**63 - 1),
    str(-(2**63)),
    None,
]
MALFORMED_AMOUNTS = ["12.5", "1,250", "ABC", "", "9" * 21, "\x01100", "１２", "1 0"]
TIMES = [
    "143000",
    "143000",
    "143030",
    "143100",
    "143500",
    "143501",
    "142930",
    "150000",
    "003000",
]
INVALID_TIMES = ["240000", "146000", "143060", "1430", "14:30", ""]
ACCOUNTS = ["0000777", "0000777", "0000777", "0888", "999"]
EDGE_CASE_ACCOUNTS = ["000", None, ' 07,"7"', "Ñ7"]
TAX_IDS = ["00012345678K", "00012345678k", "000111111111", "000111111111", "0019"]
EDGE_CASE_TAX_IDS = ["007", "000", "  ", "1-9", "Ñ😀", None]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class _RandomDataGenerator(random.Random):
    def pick(self, values, edge_cases=(None,), chance=0.12):
        return self.choice(edge_cases if self.random() < chance else values)

    def trace(self):
        channel = self.choice([0, 0, 0, 0, 7700, 8800])
        return self.pick(
            [channel * 10**8 + self.choice(SERIALS)], [None, "00A12", " 012", "12"]
        )

    def moment(self, day):
        event_date = self.pick([day], [day - timedelta(2), day + timedelta(1)])
        date_str = self.pick(
            [f"{event_date:%Y%m%d}"], ["20250230", "00000101", "2025-9-1"], 0.05
        )
        return date_str, self.pick(TIMES, INVALID_TIMES)

    def record(self, ledger, day):
        amount, (date_str, time_str) = self.pick(
            AMOUNTS, EDGE_CASE_AMOUNTS
        ), self.moment(day)
        account = self.pick(ACCOUNTS, EDGE_CASE_ACCOUNTS)
        tax_id = self.pick(TAX_IDS, EDGE_CASE_TAX_IDS)
        response_code = self.pick(["000"], ["051", "005", None])
        if ledger == SCTEF:
            proc_code = self.pick(
                ["222123", "222345", "111123", "111456", "333234"], ["999999", None]
            )
            amount = self.pick(
                [amount], MALFORMED_AMOUNTS, 0.3 if proc_code in ("999999", None) else 0
            )
            posted_at = f"{date_str[6:]}/{date_str[4:6]}/{date_str[:4]} {time_str[:2]}:{time_str[2:4]}:{time_str[4:]}"
            trace = self.trace()
            posted_at = self.pick([posted_at])
            return made.posting(
                trace,
                amount,
                day,
                proc_code=proc_code,
                from_acc=account,
                purge_date=posted_at,
            )
        if ledger not in (EBRA, EBRV):
            fields = {
                "transaction_date": date_str,
                "transaction_time": time_str,
                "rut": tax_id,
                "response_code": response_code,
            }
            accounting_date = self.moment(day + timedelta(1))[0]
            serial = self.pick(SERIALS, [None, "A12", "123456789"])
            return made.bank_record(
                serial,
                amount,
                day,
                ledger == RDAP_1178,
                accounting_date=accounting_date,
                **fields,
            )
        fields = {
            "txn_timestamp": self.pick([date_str + time_str[:4]], chance=0.03),
            "response_code": response_code,
            "origin_account": account,
            "origin_rut": tax_id,
            "destination_rut": self.pick(TAX_IDS, EDGE_CASE_TAX_IDS),
            "origin_name": self.pick(["ÑANDÚ SA", "ACME"], [None, "NA"]),
            "origin_bank": self.pick(["0012", "0013", "0014"]),
            **self.choice([{}, {}, made.PAYMENT, made.OUTGOING, made.OUTGOING]),
        }
        overrides = [
            {
                "destination_account": self.choice(
                    [None, "123", made.PAYMENT_ACCOUNT, made.PLAIN_ACCOUNT]
                )
            },
            {"reference": self.choice([None, "tef ent"])},
            {"destination_bank": None},
            {"message_type": self.choice([None, "0210", "0430"])},
        ]
        amount = self.pick(
            [amount], MALFORMED_AMOUNTS, 0 if response_code == "000" else 0.3
        )
        build_record = made.original if ledger == EBRA else made.reversal
        return build_record(
            self.trace(), amount, day, **{**fields, **self.pick([{}], overrides, 0.2)}
        )

    def feed_line(self, ledger, day, loadable):
        line = made.format_feed_line(self.record(ledger, day))
        if ledger == SCTEF:
            prefix = line.rpartition(";")[0]
            edge_cases = [
                prefix,
                f'{prefix};"a;""b"""',
                f'{prefix};x"y',
                f'{prefix};"NA"',
                made.HEADER,
                "",
                " \t",
            ]
            edge_cases += (
                []
                if loadable
                else [f"{line};", f'{prefix};"open', f'{prefix};"a""', "1;ABC;222123"]
            )
        else:
            edge_cases = [line[:-5], f"{line}tail", line[:12], "", " \t"]
        return self.pick([line], edge_cases, 0.25) + self.pick([""], ["\r"])


def _generate_feed_tables(rng):
    files, lines = [], []

    def add_delivery(name, header, content):
        # Delivery IDs decrease over time, and delivery timestamps occasionally tie.
        delivery_id = 100_000 - len(files)
        files.append(
            (
                delivery_id,
                name,
                datetime(2025, 11, 5) + timedelta(microseconds=len(files)),
                header,
            )
        )
        lines.extend(
            [
                (len(lines) + offset, delivery_id, text)
                for offset, text in enumerate(content)
            ]
        )

    headers = [
        made.HEADER,
        made.BOM + made.HEADER + "\r",
        "rrn;Txn_Amt;proc_code;FROM_ACC;PURGE_DATE;TransDTime",
    ]
    bad_headers = ["", f"{made.HEADER};CHANNEL", "RRN;rrn"]
    for day in date_range(date(2025, 10, 1), date(2025, 11, 3)):
        for ledger in LEDGERS:
            for name in ledger.file_names(day):
                if day.month == 11 and (day.day == 2 or rng.random() < 0.4):
                    continue
                num_lines = (
                    rng.choice([0, 3, 12]) if day.day in (1, 2, 9, 15, 31) else 0
                )
                content = [
                    rng.feed_line(ledger, day, loadable=True) for _ in range(num_lines)
                ]
                if rng.random() < (0.5 if ledger == SCTEF else 0.05):
                    header = (
                        rng.pick(headers, bad_headers, 0.3) if ledger == SCTEF else ""
                    )
                    superseded_lines = [
                        rng.feed_line(ledger, day, loadable=False)
                        for _ in range(rng.choice([0, 9]))
                    ]
                    add_delivery(name, header, content[::-1] + superseded_lines)
                add_delivery(
                    name, rng.choice(headers) if ledger == SCTEF else "", content
                )
    for invalid_name in [
        "EBRA_C3_2025-10-01.txt",
        "EBRA_C1_2025-02-30.txt",
        "SCTEF_2025-10-01.txt",
        "ebra_c1_2025-10-01.txt",
    ]:
        add_delivery(invalid_name, "", ["stray", "stray"])
    lines.append((len(lines), 1, "a line of no delivery"))
    return {"feed_files": files, "feed_lines": lines}


def _generate_report_tables(rng):
    header = ",".join(DETAIL_SCHEMA)
    headers_by_file = {
        "DETAIL_INCOMING_EFT_2025-03-31.csv": made.BOM + header,
        "DETAIL_INCOMING_EFT_2025-04-01.csv": header + "\r",
        "DETAIL_A_B_2025-04-01.csv": header,
        "DETAIL_EMPTY_2025-05-01.csv": None,
        "copy [1] of detail {100%} 2025-04-01 to 2025-05-02.CSV": ",".join(
            reversed(DETAIL_SCHEMA)
        ),
        "detail_extra.csv": "amount,note,id",
        "DETAIL_2025-04.csv": header,
        "detail_all_old.csv": header,
        "DETAIL_ALL.csv": header,
        "SUMMARY_INCOMING_EFT_2025-04-01.csv": header,
        "old/DETAIL_INCOMING_EFT_2025-04-02.csv": header,
    }
    lines = []
    for report_id in range(len(headers_by_file)):
        for _ in range(25):
            day = rng.choice(["2025-03-31", "2025-04-01", "2025-4-1"])
            flow = rng.choice(["INCOMING EFT", " a/b"])
            account = rng.choice(["7", " 7 ", '"7, ""ñ"" "', '""', "NA"])
            amount = rng.choice(["100", "", "1.5", " +7"])
            trace, status = rng.choice(["12", "#12", ""]), rng.pick(["MATCHED"], [""])
            line = f"{trace},{amount},{account},,,,,,{day},{status},{flow}"
            edge_cases = [f"{line},more", f"{line}\r", "12,5", "", " \t"]
            lines.append((len(lines), report_id, rng.pick([line], edge_cases, 0.3)))
    return {
        "report_files": [
            (report_id, *file) for report_id, file in enumerate(headers_by_file.items())
        ],
        "report_lines": lines,
    }


def write_tables(output_dir: Path, rows_by_table) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column.strip("`"), ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_random_tables(output_dir: Path, seed: int = 0, size: int = 700) -> str:
    rng = _RandomDataGenerator(seed)
    size_ratios = dict(zip(LEDGERS, (1.0, 0.2, 0.8, 0.2, 0.2)))
    records = [
        rng.record(ledger, rng.choice(DAYS))
        for ledger in LEDGERS
        for _ in range(int(size * size_ratios[ledger]))
    ]
    records += rng.sample(records, size // 8)
    for trace, day in zip((13, 40, 40), DAYS[3:]):
        records.append(
            made.original(trace, 100, day, **made.OUTGOING, **made.TEST_PAYER)
        )
    for trace, fee in enumerate((30, 30, 30, 7, 7), 500):
        records += [
            made.original(trace, 900, DAYS[1]),
            made.posting(trace, 900 - fee, DAYS[1]),
        ]
    staging = {
        ledger.table: made.get_ledger_rows(ledger, records) for ledger in LEDGERS
    }
    return write_tables(
        output_dir,
        {**staging, **_generate_feed_tables(rng), **_generate_report_tables(rng)},
    )
