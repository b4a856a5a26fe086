"""Declared layouts of the business tables.

Every table is read with the schema declared here; nothing is inferred. Each
column carries its Spark type, whether the layout requires it (NOT NULL) and,
for text, its maximum length in characters. Validation of incoming rows and
the constraint audit read the same declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    length: int | None = None


LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY10 = T.DecimalType(10, 2)
MONEY12 = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)


LAYOUTS: dict[str, list[Col]] = {
    "dealers": [
        Col("id", LONG, True),
        Col("dealer_code", TEXT, False, 30),
        Col("dealer_name", TEXT, True, 100),
        Col("party_type", TEXT, True),
        Col("phone", TEXT, True, 20),
        Col("address", TEXT, True),
        Col("district", TEXT, False, 100),
        Col("state", TEXT, False, 100),
        Col("credit_limit", MONEY12),
        Col("active_flag", TEXT, False, 1),
        Col("total_selling_bags", INT),
    ],
    "products": [
        Col("id", LONG, True),
        Col("product_code", TEXT, False, 30),
        Col("name", TEXT, True, 100),
        Col("category", TEXT, False, 100),
        Col("unit", TEXT, False, 30),
        Col("hsn", TEXT, False, 20),
        Col("mrp", MONEY10),
        Col("rate", MONEY10, True),
        Col("gst", PCT),
        Col("active_qty", INT),
        Col("active_flag", TEXT, False, 1),
    ],
    "employees": [
        Col("id", LONG, True),
        Col("emp_code", TEXT, False, 30),
        Col("name", TEXT, True, 100),
        Col("mobile", TEXT, True, 20),
        Col("designation", TEXT, True, 100),
        Col("region_district", TEXT, False, 150),
        Col("zm_name", TEXT, False, 100),
        Col("active_flag", TEXT, False, 1),
        Col("created_at", TS),
    ],
    "transport": [
        Col("id", LONG, True),
        Col("transport_name", TEXT, True, 100),
        Col("contact_person", TEXT, True, 100),
        Col("mobile", TEXT, True, 20),
        Col("created_at", TS),
    ],
    "dealer_orders": [
        Col("id", LONG, True),
        Col("order_date", TS, True),
        Col("dealer_id", LONG, True),
        Col("product_id", LONG, True),
        Col("employee_id", LONG),
        Col("qty", INT, True),
        Col("rate", MONEY10, True),
        Col("amount", MONEY10, True),
        Col("payment_type", TEXT, True, 20),
        Col("credit_due_date", DATE),
        Col("payment_status", TEXT, False, 30),
        Col("paid_amount", MONEY10, True),
        Col("outstanding", MONEY10, True),
        Col("delivered_qty", INT),
        Col("pending_qty", INT),
        Col("recovery_due_date", DATE),
        Col("confirmation_message", TEXT, False, 255),
        Col("notes", TEXT),
        Col("status", TEXT, True, 20),
    ],
    "payments": [
        Col("id", LONG, True),
        Col("order_id", LONG, True),
        Col("amount", MONEY10, True),
        Col("mode", TEXT, False, 30),
        Col("reference_no", TEXT, False, 100),
        Col("status", TEXT, False, 30),
        Col("notes", TEXT),
        Col("date", TS, True),
    ],
    "dispatch": [
        Col("id", LONG, True),
        Col("order_id", LONG, True),
        Col("dispatch_qty", INT, True),
        Col("invoice_no", TEXT, False, 50),
        Col("transport_name", TEXT, True, 100),
        Col("vehicle_no", TEXT, False, 50),
        Col("driver_name", TEXT, False, 100),
        Col("driver_phone", TEXT, False, 20),
        Col("lr_no", TEXT, False, 50),
        Col("eway_bill", TEXT, False, 100),
        Col("dispatch_remarks", TEXT),
        Col("dispatch_date", TS, True),
        Col("created_at", TS),
    ],
    "advance_payments": [
        Col("id", LONG, True),
        Col("dealer_id", LONG, True),
        Col("amount", MONEY12, True),
        Col("mode", TEXT, False, 30),
        Col("reference_no", TEXT, False, 100),
        Col("remarks", TEXT),
        Col("payment_date", TS, True),
        Col("created_at", TS),
    ],
    "advance_payment_adjustments": [
        Col("id", LONG, True),
        Col("advance_payment_id", LONG, True),
        Col("order_id", LONG, True),
        Col("payment_id", LONG),
        Col("adjusted_amount", MONEY12, True),
        Col("adjustment_date", TS, True),
        Col("created_at", TS),
    ],
    "delivery_proof": [
        Col("id", LONG, True),
        Col("order_id", LONG, True),
        Col("image", TEXT, True, 255),
        Col("delivery_date", DATE),
        Col("received_by", TEXT, False, 100),
        Col("receiver_phone", TEXT, False, 20),
        Col("condition_status", TEXT, False, 50),
        Col("proof_link", TEXT, False, 255),
        Col("employee_ref", TEXT, False, 50),
        Col("delivered_qty", INT),
        Col("pending_qty", INT),
        Col("notes", TEXT),
        Col("upload_date", TS, True),
    ],
}

# Inputs that are not business tables: the change intake log and the older
# payment layout that is migrated on load.
AUX_LAYOUTS: dict[str, list[Col]] = {
    "change_requests": [
        Col("request_id", TEXT, True),
        Col("seq", LONG, True),
        Col("kind", TEXT, True),
        Col("target_id", LONG),
        Col("payload", TEXT, True),
        Col("received_at", TS, True),
        Col("client", TEXT),
    ],
    "legacy_payments": [
        Col("id", LONG, True),
        Col("order_id", LONG),
        Col("amount", MONEY10),
        Col("method", TEXT),
        Col("payment_date", TS),
        Col("mode", TEXT),
        Col("date", TS),
    ],
}

BUSINESS_TABLES: tuple[str, ...] = (
    "dealers",
    "products",
    "employees",
    "transport",
    "dealer_orders",
    "dispatch",
    "delivery_proof",
    "payments",
    "advance_payments",
    "advance_payment_adjustments",
)

# Foreign keys: (child table, column, parent table). All point at the parent's id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("dealer_orders", "dealer_id", "dealers"),
    ("dealer_orders", "product_id", "products"),
    ("dealer_orders", "employee_id", "employees"),
    ("payments", "order_id", "dealer_orders"),
    ("dispatch", "order_id", "dealer_orders"),
    ("delivery_proof", "order_id", "dealer_orders"),
    ("advance_payments", "dealer_id", "dealers"),
    ("advance_payment_adjustments", "advance_payment_id", "advance_payments"),
    ("advance_payment_adjustments", "order_id", "dealer_orders"),
    ("advance_payment_adjustments", "payment_id", "payments"),
]

# The only closed text domain in the layouts.
PARTY_TYPES = ("PACS", "NON_PACS")


def layout(name: str) -> list[Col]:
    if name in LAYOUTS:
        return LAYOUTS[name]
    return AUX_LAYOUTS[name]


def schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in layout(name)])


def column_names(name: str) -> list[str]:
    return [c.name for c in layout(name)]


def text_lengths(name: str) -> dict[str, int]:
    return {c.name: c.length for c in layout(name) if c.length is not None}


def required_columns(name: str) -> list[str]:
    return [c.name for c in layout(name) if c.required]
