"""Declared schemas of the input tables. Types are never inferred, so codes keep leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(columns: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated column names. Columns not in `types` default to string."""
    return StructType(
        [StructField(name, types.get(name, _TEXT)) for name in columns.split()]
    )


INVOICES = "factsalesinvoice"
CUSTOMERS = "dimcustomer"
PRODUCTS = "dimproduct"
WAREHOUSES = "dimwarehouselocation"
SHIP_TOS = "dimcustomershipto"

LOAD_SOURCES = (INVOICES, CUSTOMERS, PRODUCTS, WAREHOUSES)
ALL_SOURCES = (*LOAD_SOURCES, SHIP_TOS)

# A later week can be delivered as incremental invoice changes plus full dimension snapshots with this suffix.
INVOICE_CHANGES = "invoice_changes"
NEXT_SUFFIX = "_next"

# Join keys per dimension: (invoice foreign key, dimension key).
FOREIGN_KEYS = {
    CUSTOMERS: ("invoiceaccountcustomerkey", "customerkey"),
    PRODUCTS: ("productkey", "productkey"),
    WAREHOUSES: ("warehouselocationkey", "warehouselocationkey"),
    SHIP_TOS: ("customershiptokey", "customershiptokey"),
}

TREE_NODE = _build_schema(
    "input_name threshold yes_node no_node leaf_value cover",
    threshold=_DOUBLE,
    yes_node=_INT,
    no_node=_INT,
    leaf_value=_DOUBLE,
    cover=_DOUBLE,
)

SCHEMAS = {
    INVOICES: _build_schema(
        """invoiceid invoicedate netamountextended quantity dataareaid salesordercreateddate
        warehouselocationkey productkey invoiceaccountcustomerkey customershiptokey shiptoseq
        city state zipcode country street salesid salesorderdate intercompanyposted""",
        invoicedate=_TIME,
        netamountextended=_DOUBLE,
        quantity=_LONG,
        salesordercreateddate=_TIME,
        salesorderdate=_TIME,
    ),
    CUSTOMERS: _build_schema(
        """rowseq customerkey harmonizedsoldtocustomername customername customergroup
        customergroupname creditmax customerid salesrep dataareaid intercompanyflag salesregion
        reportingsegment inventsiteid""",
        rowseq=_LONG,
        creditmax=_DOUBLE,
    ),
    PRODUCTS: _build_schema(
        """rowseq productkey mgrl1 mgrl2 productname itemid primaryvendorgroup itemgroupid
        itemgroupname productdescription producttype""",
        rowseq=_LONG,
    ),
    WAREHOUSES: _build_schema(
        """rowseq warehouselocationkey bulevel1 bulevel2 bulevel3 inventsiteid inventlocationid
        businessunit inventsideidname""",
        rowseq=_LONG,
    ),
    SHIP_TOS: _build_schema(
        """rowseq customershiptokey customername city state zipcode country territory salesrep
        salesregion regionalmanager vp servicingbranch reportingsegment""",
        rowseq=_LONG,
    ),
    "invoice_csv_files": _build_schema("file_name csv_text"),
    "score_log": _build_schema(
        "rowseq customer business_unit category zipcode snapshot_dt p_14 scoring_run_id",
        rowseq=_LONG,
        snapshot_dt=_DATE,
        p_14=_DOUBLE,
    ),
    "model_encoder": _build_schema(
        "feature_name feature_no feature_type fill_number fill_text levels",
        feature_no=_INT,
        fill_number=_DOUBLE,
        levels=ArrayType(_TEXT),
    ),
    "model_trees": _build_schema(
        "tree_no best_iteration nodes",
        tree_no=_LONG,
        best_iteration=_LONG,
        nodes=ArrayType(TREE_NODE),
    ),
    "snapshot_registry": _build_schema(
        """dataset_name snapshot_week batch_id status row_count source_watermark started_at
        completed_at error_message""",
        snapshot_week=_DATE,
        row_count=_LONG,
        started_at=_TIME,
        completed_at=_TIME,
    ),
    "run_log": _build_schema(
        "entry_id stage logged_at payload", entry_id=_LONG, logged_at=_TIME
    ),
}
SCHEMAS |= {name + NEXT_SUFFIX: SCHEMAS[name] for name in FOREIGN_KEYS}
SCHEMAS[INVOICE_CHANGES] = StructType(
    [*SCHEMAS[INVOICES], StructField("cancelled", BooleanType())]
)
