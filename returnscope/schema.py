"""Schema of the order line table, which has one row per purchased item."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LABEL = "returned"
PROBABILITY = "return_probability"
PREDICTION = "prediction"

# Maps each column name to its header in the shop's CSV exports.
CSV_NAMES = {
    "id": "ID",
    "order_id": "OrderID",
    "customer_id": "CustomerID",
    "customer_state": "CustomerState",
    "customer_birth_date": "CustomerBirthDate",
    "order_date": "OrderDate",
    "product_department": "ProductDepartment",
    "product_size": "ProductSize",
    "product_cost": "ProductCost",
    "discount_pct": "DiscountPct",
    "purchase_price": "PurchasePrice",
    LABEL: "Returned",
}

LINE_COLUMNS = tuple(name for name in CSV_NAMES if name != LABEL)
IDENTIFIER_COLUMNS = ("id", "order_id", "customer_id")
CATEGORY_COLUMNS = ("customer_state", "product_department", "product_size")
DATE_COLUMNS = ("customer_birth_date", "order_date")
AMOUNT_COLUMNS = ("product_cost", "discount_pct", "purchase_price")
# History columns required by the label-based features, in addition to id.
RETURN_HISTORY_COLUMNS = ("customer_id", "order_date", "product_department", LABEL)

# Storage schemas for order lines, with dates as unparsed strings.
NEW_LINES_SCHEMA = (
    "id string, order_id string, customer_id string, customer_state string, "
    "customer_birth_date string, order_date string, product_department string, "
    "product_size string, product_cost bigint, discount_pct double, purchase_price double"
)
HISTORY_SCHEMA = f"{NEW_LINES_SCHEMA}, {LABEL} int"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing_columns)}")
