"""Schemas of the source, silver and gold tables.

Table and column names are an interface that upstream exports and downstream dashboards rely on,
so the misspelled `lenght` and the French gold names must not change.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
COUNT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
DEGREES = DecimalType(12, 8)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE = {
    "shop_orders": columns(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "order_items": columns(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "order_payments": columns(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    "order_reviews": columns(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "customers": columns(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": columns(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "products": columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=AMOUNT,
        product_length_cm=AMOUNT,
        product_height_cm=AMOUNT,
        product_width_cm=AMOUNT,
    ),
    "geolocation": columns(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DEGREES,
        geolocation_lng=DEGREES,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "product_category_name_translation": columns(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

SILVER = {
    "orders_enriched": columns(
        order_id=TEXT,
        customer_id=TEXT,
        customer_state=TEXT,
        customer_city=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
        delivery_delay_days=INT,
        payment_value=TOTAL,
        payment_type=TEXT,
        review_score=DOUBLE,
    ),
    "products_translated": columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_category_name_english=TEXT,
        product_weight_g=AMOUNT,
    ),
}

REGION_REVENUE = "ca_par_region"
CATEGORY_REVENUE = "ca_par_categorie"
DELIVERY_DELAY = "delai_livraison_moyen"
SELLER_SATISFACTION = "score_satisfaction_par_vendeur"

GOLD = {
    REGION_REVENUE: columns(
        customer_state=TEXT, total_ca=DOUBLE, nb_commandes=COUNT, ca_moyen=DOUBLE
    ),
    CATEGORY_REVENUE: columns(
        product_category_name_english=TEXT, total_ca=DOUBLE, nb_produits_vendus=COUNT
    ),
    DELIVERY_DELAY: columns(
        customer_state=TEXT, delai_moyen_jours=DOUBLE, nb_commandes_livrees=COUNT
    ),
    SELLER_SATISFACTION: columns(
        seller_id=TEXT,
        seller_state=TEXT,
        note_moyenne=DOUBLE,
        nb_avis=COUNT,
        nb_commandes=COUNT,
    ),
}

# Silver tables that are built by separate jobs and excluded from the full refresh.
SILVER_EXTRAS = {
    "order_line_facts": columns(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        price=AMOUNT,
        freight_value=AMOUNT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        delivery_delay_days=INT,
        customer_unique_id=TEXT,
        customer_state=TEXT,
        seller_state=TEXT,
        category=TEXT,
    ),
    "shop_orders_valid": SOURCE["shop_orders"],
    "shop_orders_quarantine": StructType(
        [*SOURCE["shop_orders"], *columns(reason=TEXT)]
    ),
    "order_items_valid": SOURCE["order_items"],
    "order_items_quarantine": StructType(
        [*SOURCE["order_items"], *columns(reasons=TEXT)]
    ),
}

# Tables that streaming jobs append to.
LIVE = {
    "live_order_items": SOURCE["order_items"],
    "live_reviews": columns(
        review_id=TEXT, order_id=TEXT, review_score=INT, answered_at=TIMESTAMP
    ),
    "live_late_complaints": columns(
        order_id=TEXT,
        review_id=TEXT,
        review_score=INT,
        answered_at=TIMESTAMP,
        delivery_delay_days=INT,
    ),
}

TABLE_SCHEMAS = SOURCE | SILVER | SILVER_EXTRAS | GOLD | LIVE

BUYER_ID = "customer_unique_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_DATES = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)


def key_column(table: str) -> str:
    """Return the table's key column, which is always the first in its schema."""
    return TABLE_SCHEMAS[table].names[0]


def departures(table: str, actual_schema: StructType) -> list[str]:
    """Return a schema mismatch message for each missing, undeclared or wrongly typed column."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table]
    }
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    return [
        f"{table}.{name}: declared {expected_types.get(name, 'absent')}, "
        f"found {actual_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
