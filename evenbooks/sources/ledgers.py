"""Definitions of the five reconciled ledgers, their record layouts and their feed files."""

from dataclasses import dataclass
from datetime import date

from evenbooks.schema import DATE


@dataclass(frozen=True)
class Layout:
    """A text record layout: fixed-width if ``widths`` is set, otherwise delimited with a header row."""

    fields: tuple[str, ...]
    id_field: str
    amount_field: str
    widths: tuple[int, ...] = ()

    @classmethod
    def fixed(
        cls, widths: dict[str, int], id_field: str, amount_field: str
    ) -> "Layout":
        """Build a fixed-width layout from a mapping of field names to character widths, in record order."""
        return cls(tuple(widths), id_field, amount_field, tuple(widths.values()))

    @property
    def delimited(self) -> bool:
        return not self.widths


CLEARING_LAYOUT = Layout.fixed(
    {
        "trace_id": 12,
        "amount": 12,
        "txn_timestamp": 12,
        "response_code": 3,
        "origin_account": 20,
        "destination_account": 20,
        "reference": 17,
        "origin_bank": 4,
        "destination_bank": 4,
        "origin_rut": 12,
        "destination_rut": 12,
        "origin_name": 18,
        "message_type": 4,
        "reference_2": 8,
    },
    id_field="trace_id",
    amount_field="amount",
)

BANK_RECORD_LAYOUT = Layout.fixed(
    {
        "merchant_code": 4,
        "transaction_date": 8,
        "transaction_time": 6,
        "sequence_no": 8,
        "rut": 20,
        "amount": 15,
        "accounting_date": 8,
        "response_code": 3,
    },
    id_field="sequence_no",
    amount_field="amount",
)

PROCESSOR_LAYOUT = Layout(
    ("rrn", "txn_amt", "proc_code", "from_acc", "purge_date", "transdtime"),
    id_field="rrn",
    amount_field="txn_amt",
)

LAYOUTS = (CLEARING_LAYOUT, BANK_RECORD_LAYOUT, PROCESSOR_LAYOUT)


@dataclass(frozen=True)
class Ledger:
    """A source system's transaction ledger: its report label, staging table, layout, sender and feeds."""

    label: str
    table: str
    layout: Layout
    sender: str
    feeds: tuple[str, ...]

    @property
    def schema(self) -> dict[str, str]:
        """The staging table schema: every field as a string, plus the business date."""
        return {**dict.fromkeys(self.layout.fields, "string"), DATE: "date"}

    @property
    def extension(self) -> str:
        return "csv" if self.layout.delimited else "txt"

    def file_names(self, day: date) -> list[str]:
        """Return the required file names for a business date."""
        return [f"{feed}_{day}.{self.extension}" for feed in self.feeds]


EBRA = Ledger("EBRA", "ebra_raw", CLEARING_LAYOUT, "EBRA", ("EBRA_C1", "EBRA_C2"))
EBRV = Ledger("EBRV", "ebrv_raw", CLEARING_LAYOUT, "EBRA", ("EBRV_C1", "EBRV_C2"))
SCTEF = Ledger("SCTEF", "sctef_raw", PROCESSOR_LAYOUT, "SCTEF", ("SCTEF",))
RDAP_1172 = Ledger(
    "RDAP 1172", "rdap_1172_raw", BANK_RECORD_LAYOUT, "RDAP", ("RDAP1172",)
)
RDAP_1178 = Ledger(
    "RDAP 1178", "rdap_1178_raw", BANK_RECORD_LAYOUT, "RDAP", ("RDAP1178",)
)

CLEARING_LOGS = (EBRA, EBRV)
BANK_RECORD_LEDGERS = (RDAP_1172, RDAP_1178)
LEDGERS = (*CLEARING_LOGS, SCTEF, *BANK_RECORD_LEDGERS)
LEDGER_BY_FEED = {feed: ledger for ledger in LEDGERS for feed in ledger.feeds}
SENDERS = tuple(dict.fromkeys(ledger.sender for ledger in LEDGERS))
