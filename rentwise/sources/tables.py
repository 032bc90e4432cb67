"""Source table schemas and readers.

Each table has one explicit schema, so a read never infers types and a
projection reaches the Parquet scan as a pruned ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


RENT_ORDERS = _schema(
    ("id", _L, False), ("order_date", _D, False), ("status", _S, False), ("user_id", _L, True),
    ("source_path", _S, True), ("created_at", _TS, True), ("updated_at", _TS, True),
)
CRM_RENT = _schema(
    ("id", _L, False), ("order_date", _D, False), ("rent_start", _D, False), ("rent_end", _D, False),
    ("promocode", _S, True),
)
ORDER_LINES = _schema(("id", _L, False), ("order_id", _L, False), ("item_id", _L, False))
RENTAL_ITEMS = _schema(
    ("id", _L, False), ("item_name", _S, False), ("country_id", _L, False),
    ("price_per_day", T.DecimalType(9, 2), True), ("total_price", T.DecimalType(9, 2), True),
    ("animal_age", _I, True), ("category_id", _L, False),
)
CATEGORY = _schema(("id", _L, False), ("category_name", _S, False), ("category_license", _S, False))
COUNTRY = _schema(("id", _L, False), ("country_name", _S, False), ("continent", _S, False), ("population", _L, False))
AD_COSTS = _schema(
    ("cost_date", _D, False), ("cost_source", _S, False), ("visits", _I, True), ("costs", T.DecimalType(10, 2), True),
)
STATUS_DECISIONS = _schema(
    ("decision_id", _L, False), ("order_id", _L, False), ("status", _S, False), ("decided_at", _TS, False),
    ("decided_by", _S, True),
)
STAGED_ORDERS = _schema(
    ("id", _L, False), ("order_date", _D, False), ("status", _S, False), ("user_id", _L, True),
    ("source_path", _S, True), ("rent_start", _D, False), ("rent_end", _D, False), ("rent_days", _I, True),
    ("promocode", _S, True),
)
STAGED_LINES = _schema(
    ("id", _L, False), ("order_id", _L, False), ("item_id", _L, False), ("item_name", _S, False),
    ("country_id", _L, False), ("price_per_day", T.DecimalType(9, 2), True),
    ("total_price", T.DecimalType(9, 2), True), ("category_id", _L, False),
)
# Revenue rows as the daily runs promoted them; ``revenue`` and ``status`` are those of that day.
REVENUE_HISTORY = _schema(
    ("id", _L, False), ("order_id", _L, False), ("item_id", _L, False), ("order_date", _D, False),
    ("status", _S, False), ("revenue", T.DecimalType(19, 3), False), ("promoted_on", _D, False),
)
LINE_ENTRIES = _schema(("line_id", _L, False), ("entered_at", _TS, False))
ITEM_PRICES = _schema(
    ("id", _L, False), ("item_id", _L, False), ("valid_from", _D, False), ("price_per_day", T.DecimalType(9, 2), True),
)
# The revenue fact and the hot and history tables built from it.
REVENUE = _schema(
    ("row_id", _L, False), ("order_id", _L, False), ("order_date", _D, False), ("status", _S, False),
    ("source_path", _S, True), ("user_id", _L, True), ("promocode", _S, True), ("item_id", _L, True),
    ("country_id", _L, True), ("category_id", _L, True), ("revenue_raw", T.DecimalType(18, 2), True),
    ("first_source", _S, True), ("last_source", _S, True), ("revenue", T.DecimalType(19, 3), True),
)

SCHEMAS: dict[str, T.StructType] = {
    "rent_orders": RENT_ORDERS,
    "crm_rent": CRM_RENT,
    "order_lines": ORDER_LINES,
    "rental_items": RENTAL_ITEMS,
    "category": CATEGORY,
    "country": COUNTRY,
    "ad_costs": AD_COSTS,
    "status_decisions": STATUS_DECISIONS,
    "staged_orders": STAGED_ORDERS,
    "staged_lines": STAGED_LINES,
    "revenue_history": REVENUE_HISTORY,
    "line_entries": LINE_ENTRIES,
    "item_prices": ITEM_PRICES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table under ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy accessor for the source tables of one directory: ``src.rent_orders``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
