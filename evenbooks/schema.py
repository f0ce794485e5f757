"""Column names, labels and output schemas shared by all jobs."""

FLOW = "reconciliation"
DATE = "reconciliation_date"

# Records can cancel or match only when all four of these columns are equal.
MATCH_KEY = (FLOW, DATE, "id", "amount")
# The match key plus side and occurrence number uniquely identifies a record.
ROW_KEY = (FLOW, DATE, "side", "id", "amount", "rn")

PRIMARY = "primary"
REVERSAL = "reversal"
COUNTERPART = "counterpart"
SIDES = (PRIMARY, REVERSAL, COUNTERPART)

MATCHED = "matched"
BREAK = "break"
REVERSED = "reversed"
APPLIED, ORPHAN = "applied", "orphan"

# Individual amounts are 64-bit integers; sums need a wider type to avoid overflow.
MONEY_TYPE = "decimal(38,0)"

DETAIL_SCHEMA = {
    "id": "string",
    "amount": "bigint",
    "origin_account": "string",
    "destination_account": "string",
    "origin_rut": "string",
    "destination_rut": "string",
    "transaction_date": "string",
    "transaction_time": "string",
    DATE: "date",
    "status": "string",
    FLOW: "string",
}

SUMMARY_SCHEMA = {
    FLOW: "string",
    DATE: "date",
    "status": "string",
    "total": "bigint",
    "amount": MONEY_TYPE,
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
