"""Declared schemas of the raw domain tables and a reader that applies them.

The jobs never infer a schema: every table is read with the types declared
here, so a changed upstream file fails loudly instead of silently changing
the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness", "compactness",
    "concavity", "concave_points", "symmetry", "fractal_dimension",
]
DIAGNOSIS_FEATURES = [f"{m}_{s}" for s in ("mean", "se", "worst") for m in MEASURES]

SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": _schema(("date", S), ("date_block_num", I), ("shop_id", L), ("item_id", L),
                           ("item_price", D), ("item_cnt_day", D)),
    "catalog_items": _schema(("item_id", L), ("item_name", S), ("item_category_id", L)),
    "item_groups": _schema(("item_category_id", L), ("item_category_name", S)),
    "shop_list": _schema(("shop_id", L), ("shop_name", S)),
    "forecast_requests": _schema(("ID", L), ("shop_id", L), ("item_id", L)),
    "passengers": _schema(("PassengerId", L), ("Survived", I), ("Pclass", I), ("Name", S), ("Sex", S),
                          ("Age", D), ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D),
                          ("Cabin", S), ("Embarked", S)),
    "hourly_rentals": _schema(("station_id", L), ("datetime", S), ("season", I), ("holiday", I),
                              ("workingday", I), ("weather", I), ("temp", D), ("atemp", D),
                              ("humidity", I), ("windspeed", D), ("casual", I), ("registered", I),
                              ("count", I)),
    "diagnoses": _schema(("id", L), ("diagnosis", S), *[(c, D) for c in DIAGNOSIS_FEATURES],
                         ("unnamed_32", D)),
    "player_tests": _schema(("userid", L), ("version", S), ("sum_gamerounds", L),
                            ("retention_1", B), ("retention_7", B)),
    "promo_weeks": _schema(("MarketID", L), ("MarketSize", S), ("LocationID", L), ("AgeOfStore", I),
                           ("Promotion", I), ("week", I), ("SalesInThousands", D)),
    "loan_payments": _schema(("Loan_ID", S), ("loan_status", S), ("Principal", I), ("terms", I),
                             ("effective_date", S), ("due_date", S), ("paid_off_time", S),
                             ("past_due_days", I), ("age", I), ("education", S), ("Gender", S)),
}

DOMAIN_TABLES = [
    "shop_list", "item_groups", "catalog_items", "daily_sales", "forecast_requests", "passengers",
    "hourly_rentals", "diagnoses", "player_tests", "promo_weeks", "loan_payments",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as stored, with the types written in the file."""
    return spark.read.parquet(table_path(root, name))
