"""Shared column name constants."""

# Orders reference a customer record (customer_id). One unique customer may have many records.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
STATE = "customer_state"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

# Ingestion metadata: a row's position in file order and its arrival date.
INGEST_SEQ = "ingest_seq"
LOAD_DATE = "load_date"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASED_AT,
    "payment_value",
    CUSTOMER_UNIQUE_ID,
    STATE,
    "total_price",
    "total_freight",
)

METRICS = ("recency", "frequency", "monetary")
RFM_COLUMNS = (
    CUSTOMER_UNIQUE_ID,
    *METRICS,
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
)
