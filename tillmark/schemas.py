"""Explicit schemas for all input and output tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Monetary values use decimals so that sums and ties do not depend on how rows are partitioned.
PRICE_TYPE = DecimalType(14, 4)
LINE_REVENUE_TYPE = DecimalType(25, 4)
REVENUE_TOTAL_TYPE = DecimalType(38, 4)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVOICE_LINES_SCHEMA = build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=PRICE_TYPE,
    customer_id=LongType(),
    country=StringType(),
)
LINE_COLUMNS = tuple(INVOICE_LINES_SCHEMA.names)

# Maps spreadsheet and CSV export headers to invoice line column names.
EXPORT_COLUMN_MAPPING = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

FEED_SCHEMA = build_schema(
    build_schema(feed_id=LongType(), received_at=TimestampNTZType()),
    INVOICE_LINES_SCHEMA,
)
WORKBOOK_FILES_SCHEMA = build_schema(file_name=StringType(), file_body=BinaryType())
CSV_FILES_SCHEMA = build_schema(file_name=StringType(), file_body=StringType())
# A/B test participants and their assignment to treatment or control.
TREATMENT_ASSIGNMENTS_SCHEMA = build_schema(
    customer_id=LongType(), treated=BooleanType()
)

WORKBOOK_VALIDATION_SCHEMA = build_schema(
    file_name=StringType(),
    status=StringType(),
    data_rows=LongType(),
    first_bad_row=IntegerType(),
)

TRANSACTIONS_SCHEMA = build_schema(INVOICE_LINES_SCHEMA, revenue=LINE_REVENUE_TYPE)

CUSTOMER_FEATURES_SCHEMA = build_schema(
    customer_id=LongType(),
    last_purchase=TimestampNTZType(),
    first_purchase=TimestampNTZType(),
    frequency=LongType(),
    monetary=REVENUE_TOTAL_TYPE,
    total_items=LongType(),
    avg_order_value=DoubleType(),
    recency=LongType(),
    customer_lifetime_days=LongType(),
    avg_days_between_orders=DoubleType(),
)

RFM_SEGMENTS_SCHEMA = build_schema(
    CUSTOMER_FEATURES_SCHEMA,
    r_score=IntegerType(),
    f_score=IntegerType(),
    m_score=IntegerType(),
    rfm_score=IntegerType(),
    segment=StringType(),
)

CLUSTER_COLUMNS_SCHEMA = build_schema(
    cluster=IntegerType(), k=IntegerType(), silhouette=DoubleType()
)
CUSTOMER_CLUSTERS_SCHEMA = build_schema(RFM_SEGMENTS_SCHEMA, CLUSTER_COLUMNS_SCHEMA)

COHORT_RETENTION_SCHEMA = build_schema(
    cohort_month=StringType(),
    cohort_index=IntegerType(),
    active_customers=LongType(),
    base=LongType(),
    retention=DoubleType(),
)

CHURN_DATASET_SCHEMA = build_schema(
    CUSTOMER_FEATURES_SCHEMA,
    future_orders=LongType(),
    churn=IntegerType(),
    cutoff=TimestampNTZType(),
)

FEATURE_IMPORTANCE_SCHEMA = build_schema(
    feature=StringType(),
    model=StringType(),
    importance=DoubleType(),
    importance_rank=IntegerType(),
)

MODEL_COMPARISON_SCHEMA = build_schema(
    model=StringType(),
    train_rows=LongType(),
    test_rows=LongType(),
    test_churners=LongType(),
    roc_auc=DoubleType(),
    true_positives=LongType(),
    false_positives=LongType(),
    churn_precision=DoubleType(),
    churn_recall=DoubleType(),
    churn_f1=DoubleType(),
    accuracy=DoubleType(),
    selected=BooleanType(),
)

# Output tables of a full analysis, in write order.
ANALYSIS_TABLE_SCHEMAS = {
    "clean_transactions": TRANSACTIONS_SCHEMA,
    "customer_features": CUSTOMER_FEATURES_SCHEMA,
    "rfm_segments": RFM_SEGMENTS_SCHEMA,
    "customer_clusters": CUSTOMER_CLUSTERS_SCHEMA,
    "cohort_retention": COHORT_RETENTION_SCHEMA,
    "churn_dataset": CHURN_DATASET_SCHEMA,
    "feature_importance": FEATURE_IMPORTANCE_SCHEMA,
}

RFM_MEASURES = ("recency", "frequency", "monetary")
CUSTOMER_MEASURES = (
    *RFM_MEASURES,
    "avg_order_value",
    "total_items",
    "customer_lifetime_days",
)

# Input features of the churn models, in coefficient order.
CHURN_FEATURE_COLUMNS = (
    "frequency",
    "monetary",
    "total_items",
    "avg_order_value",
    "recency",
    "customer_lifetime_days",
    "avg_days_between_orders",
)
