"""Flow definitions: which records are reconciled against each other, and the resulting status labels.

Flows are declarative configuration. They all run through the same plan, so adding one needs no code changes.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from evenbooks.schema import COUNTERPART, PRIMARY, REVERSAL, SIDES
from evenbooks.sources.ledgers import (
    EBRA,
    EBRV,
    LEDGERS,
    RDAP_1172,
    RDAP_1178,
    SCTEF,
    Ledger,
)

INCOMING_EFT = "INCOMING EFT"
INCOMING_PAYMENTS = "INCOMING PAYMENTS"
INTERNAL_PAYMENTS = "INTERNAL PAYMENTS"
OUTGOING_EFT = "OUTGOING EFT"

# Clearing network codes: message types, the approval response code and two products.
ORIGINAL_MESSAGE = "0210"
REVERSAL_MESSAGE = "0430"
APPROVED_RESPONSE = "000"
TRANSFER_PRODUCT = "TEF ENT"
PAYMENT_PRODUCT = "PAGO"
MESSAGE_TYPES = {EBRA: ORIGINAL_MESSAGE, EBRV: REVERSAL_MESSAGE}


@dataclass(frozen=True)
class Screen:
    """Filter that excludes trace IDs used by a test originator, on any date or only on the same date.

    The originator is identified by a match on all three raw values.
    """

    origin_rut: str = "254568785"
    origin_account: str = "645459783214"
    origin_name: str = "CMT"
    same_day: bool = False


@dataclass(frozen=True)
class Side:
    """The subset of one ledger's records that a flow includes.

    ``scope`` is a Spark SQL predicate on the staging row; clearing rows also expose ``bin``.
    ``short_id`` matches on the serial number only. ``other_bank`` names the column that
    holds the other bank's code, and ``label`` overrides the ledger's name in statuses.
    """

    ledger: Ledger
    scope: str = "true"
    short_id: bool = False
    other_bank: str | None = None
    screen: Screen | None = None
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or self.ledger.label


@dataclass(frozen=True)
class Flow:
    """A reconciliation of a primary ledger, net of any reversals, against a counterpart.

    In the detail table, a matched pair uses the primary's fields, except that ``borrowed`` fields come
    from the counterpart. An unmatched counterpart uses its own fields, omitting those in ``withheld``.
    """

    name: str
    primary: Side
    counterpart: Side
    reversal: Side | None = None
    borrowed: tuple[str, ...] = ()
    withheld: tuple[str, ...] = ()

    @property
    def sides(self) -> dict[str, Side]:
        sides = {
            PRIMARY: self.primary,
            REVERSAL: self.reversal,
            COUNTERPART: self.counterpart,
        }
        return {role: side for role, side in sides.items() if side}

    @property
    def screens(self) -> set[Screen]:
        return {side.screen for side in self.sides.values() if side.screen}

    @property
    def statuses(self) -> dict[str, str]:
        """The status label for each stage, in report order."""
        primary = self.primary.name
        counterpart = self.counterpart.name
        netting_statuses = (
            {"reversals": self.reversal.name, "survivors": f"APPROVED {primary} TOTAL"}
            if self.reversal
            else {}
        )
        return {
            "originals": primary,
            **netting_statuses,
            "postings": counterpart,
            "matched": f"{counterpart} MATCHED {primary}",
            "counterpart_breaks": f"{counterpart} NOT MATCHED {primary}",
            "primary_breaks": f"{primary} NOT MATCHED {counterpart}",
        }

    def narrowed(self, condition: str, roles: Iterable[str] = SIDES) -> "Flow":
        """Return a copy with ``condition`` added to the scope of the sides in ``roles`` (all by default)."""
        sides = {role: side for role, side in self.sides.items() if role in roles}
        scoped_sides = {
            role: replace(side, scope=f"({side.scope}) AND ({condition})")
            for role, side in sides.items()
        }
        return replace(self, **scoped_sides)

    def __post_init__(self) -> None:
        if len({side.name for side in self.sides.values()}) < len(self.sides):
            raise ValueError(f"the sides of {self.name} need different labels")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "Flow":
        """Build a flow from parsed JSON, where each side references its ledger by staging table name."""
        ledgers_by_table = {ledger.table: ledger for ledger in LEDGERS}

        def build_side(
            ledger: str, screen: Mapping[str, Any] | None = None, **options: Any
        ) -> Side:
            return Side(
                ledgers_by_table[ledger],
                screen=None if screen is None else Screen(**screen),
                **options,
            )

        sides = {
            role: build_side(**settings[role]) for role in SIDES if role in settings
        }
        fields = {
            name: tuple(settings.get(name, ())) for name in ("borrowed", "withheld")
        }
        return cls(**{**settings, **sides, **fields})


def get_screens(flows: Iterable[Flow]) -> set[Screen]:
    return {screen for flow in flows for screen in flow.screens}


def sql_text(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_predicate(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for a column and a list of string values."""
    return f"{column} IN ({', '.join(map(sql_text, values))})"


def approved_messages(ledger: Ledger) -> str:
    """Build a SQL predicate that selects approved messages of the clearing log's message type."""
    return f"message_type = '{MESSAGE_TYPES[ledger]}' AND response_code = '{APPROVED_RESPONSE}'"


def build_clearing_side(ledger: Ledger, scope: str, **options: Any) -> Side:
    """Build a side from a clearing log's approved messages that also satisfy ``scope``."""
    return Side(ledger, f"{approved_messages(ledger)} AND ({scope})", **options)


@dataclass(frozen=True)
class Bank:
    """The codes used to route one bank's transactions into the four standard flows."""

    code: str = "0051"
    payment_bins: tuple[str, ...] = ("000945732", "000913765", "000375654")
    incoming_codes: tuple[str, ...] = ("222123", "222234", "222345")
    internal_codes: tuple[str, ...] = ("333123", "333234", "333345")
    outgoing_codes: tuple[str, ...] = ("111123", "111234", "111456")
    screen: Screen = Screen()

    def flows(self) -> tuple[Flow, ...]:
        return (
            self.incoming_eft(),
            self.incoming_payments(),
            self.internal_payments(),
            self.outgoing_eft(),
        )

    @property
    def incoming(self) -> str:
        return f"destination_bank = {sql_text(self.code)}"

    @property
    def outgoing(self) -> str:
        return f"destination_bank <> {sql_text(self.code)}"

    @property
    def to_payment_bin(self) -> str:
        return sql_in_predicate("bin", self.payment_bins)

    def incoming_eft(self) -> Flow:
        scope = f"{self.incoming} AND reference = '{TRANSFER_PRODUCT}' AND NOT {self.to_payment_bin}"
        return Flow(
            INCOMING_EFT,
            primary=build_clearing_side(EBRA, scope, other_bank="origin_bank"),
            reversal=build_clearing_side(EBRV, scope, other_bank="origin_bank"),
            counterpart=Side(SCTEF, sql_in_predicate("proc_code", self.incoming_codes)),
        )

    def incoming_payments(self) -> Flow:
        scope = f"{self.incoming} AND reference = '{PAYMENT_PRODUCT}' AND {self.to_payment_bin}"
        return Flow(
            INCOMING_PAYMENTS,
            primary=build_clearing_side(
                EBRA, scope, short_id=True, other_bank="origin_bank"
            ),
            reversal=build_clearing_side(
                EBRV, scope, short_id=True, other_bank="origin_bank"
            ),
            counterpart=Side(RDAP_1172),
            withheld=("origin_rut",),
        )

    def internal_payments(self) -> Flow:
        return Flow(
            INTERNAL_PAYMENTS,
            primary=Side(
                SCTEF, sql_in_predicate("proc_code", self.internal_codes), short_id=True
            ),
            counterpart=Side(RDAP_1178),
            borrowed=("origin_rut",),
            withheld=("origin_rut",),
        )

    def outgoing_eft(self) -> Flow:
        """Build the outgoing EFT flow.

        Only reversals are filtered by BIN, so a transfer to a payment BIN is never cancelled.
        """
        options = {"other_bank": "destination_bank", "screen": self.screen}
        return Flow(
            OUTGOING_EFT,
            primary=build_clearing_side(EBRA, self.outgoing, **options),
            reversal=build_clearing_side(
                EBRV, f"{self.outgoing} AND NOT {self.to_payment_bin}", **options
            ),
            counterpart=Side(SCTEF, sql_in_predicate("proc_code", self.outgoing_codes)),
        )

    def other_products(self) -> Flow:
        """Build an optional fifth flow for incoming products and processing codes that the standard flows do not cover."""
        is_standard_product = sql_in_predicate(
            "reference", (TRANSFER_PRODUCT, PAYMENT_PRODUCT)
        )
        is_standard_code = sql_in_predicate(
            "proc_code", self.incoming_codes + self.internal_codes + self.outgoing_codes
        )
        scope = f"{self.incoming} AND (reference IS NULL OR NOT {is_standard_product})"
        return Flow(
            "OTHER PRODUCTS",
            primary=build_clearing_side(EBRA, scope, other_bank="origin_bank"),
            reversal=build_clearing_side(EBRV, scope, other_bank="origin_bank"),
            counterpart=Side(SCTEF, f"proc_code IS NULL OR NOT {is_standard_code}"),
        )


def parse_settings(settings: Mapping[str, Any]) -> tuple[Bank, tuple[Flow, ...]]:
    """Build the bank and its flows from parsed JSON settings.

    ``bank`` overrides fields of :class:`Bank`. Each entry in ``flows`` is added to the bank's four
    standard flows, or replaces the one with the same name.
    """
    bank_settings = settings.get("bank", {})
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in bank_settings.items()
    }
    bank = Bank(**{**overrides, "screen": Screen(**overrides.get("screen", {}))})
    flows = (*bank.flows(), *map(Flow.from_dict, settings.get("flows", ())))
    return bank, tuple({flow.name: flow for flow in flows}.values())


DEFAULT_BANK = Bank()
STANDARD_FLOWS = DEFAULT_BANK.flows()
OTHER_PRODUCTS = DEFAULT_BANK.other_products()
# Flows that clear through the central bank, and therefore have reversals and a counterparty bank.
CLEARING_FLOWS = tuple(flow for flow in STANDARD_FLOWS if flow.reversal)
