"""Declared schemas of the three input tables and the column groups the
analyses refer to."""

from __future__ import annotations

from pyspark.sql import types as T

HOUSEHOLDS = T.StructType(
    [
        T.StructField("hshd_num", T.LongType()),
        T.StructField("l", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("income_range", T.StringType()),
        T.StructField("homeowner", T.StringType()),
        T.StructField("hshd_composition", T.StringType()),
        T.StructField("hh_size", T.StringType()),
        T.StructField("children", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_num", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("brand_ty", T.StringType()),
        T.StructField("natural_organic_flag", T.StringType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("basket_num", T.LongType()),
        T.StructField("hshd_num", T.LongType()),
        T.StructField("purchase", T.DateType()),
        T.StructField("product_num", T.LongType()),
        T.StructField("spend", T.DecimalType(18, 2)),
        T.StructField("units", T.IntegerType()),
        T.StructField("store_r", T.StringType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

SCHEMAS = {"households": HOUSEHOLDS, "products": PRODUCTS, "transactions": TRANSACTIONS}

HOUSEHOLD_ATTRIBUTES = [f.name for f in HOUSEHOLDS.fields if f.name != "hshd_num"]
PRODUCT_ATTRIBUTES = [f.name for f in PRODUCTS.fields if f.name != "product_num"]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# Columns that identify an enriched line in derived outputs.
LINE_ID = ["basket_num", "hshd_num", "product_num"]

# The ten categorical columns of an enriched line, in model feature order.
CATEGORICAL = [
    "age_range",
    "marital",
    "income_range",
    "homeowner",
    "hshd_composition",
    "department",
    "commodity",
    "brand_ty",
    "natural_organic_flag",
    "store_r",
]

# The numeric columns that are parsed from text or cast for modelling.
NUMERIC = ["hh_size", "children", "spend", "units", "week_num", "year"]

# Model features in order, with their display names.
FEATURES = [
    ("age_range_encoded", "Age Range"),
    ("marital_encoded", "Marital Status"),
    ("income_range_encoded", "Income Range"),
    ("homeowner_encoded", "Homeowner Status"),
    ("hshd_composition_encoded", "Household Composition"),
    ("hh_size", "Household Size"),
    ("children", "Children"),
    ("department_encoded", "Department"),
    ("commodity_encoded", "Commodity"),
    ("brand_ty_encoded", "Brand Type"),
    ("natural_organic_flag_encoded", "Natural Organic Flag"),
    ("store_r_encoded", "Store Region"),
    ("week_num", "Week Number"),
    ("year", "Year"),
]
FEATURE_COLUMNS = [name for name, _ in FEATURES]

# Household columns shown on the lookup page, in display order.
LOOKUP_COLUMNS = [
    "hshd_num",
    "basket_num",
    "purchase",
    "product_num",
    "department",
    "commodity",
    "spend",
    "units",
    "store_r",
    "week_num",
    "year",
    "l",
    "age_range",
    "marital",
    "income_range",
    "homeowner",
    "hshd_composition",
    "hh_size",
    "children",
]
LOOKUP_SORT = ["hshd_num", "basket_num", "year", "week_num", "product_num", "department", "commodity"]
