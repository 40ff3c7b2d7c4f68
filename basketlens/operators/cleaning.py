"""Cleaning steps: display text, numeric coercion, category labels, modes,
codes and week start dates.

Each step cleans only its own columns so the analyses that must see raw
values (the SQL-style breakdowns) still do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.dates import WEEK_START_SQL, week_start_date
from basketlens.functions.text import (
    MISSING_LABEL,
    NULL_TOKEN,
    WHITE_SPACE_SQL,
    category_label,
    display_text,
    strip_ws,
    text_to_number,
)


def display_clean_households(h: DataFrame) -> DataFrame:
    """Households with their eight text columns stripped and blanks as 'N/A'."""
    return h.select("hshd_num", *[display_text(F.col(c)).alias(c) for c in S.HOUSEHOLD_ATTRIBUTES])


DISPLAY_CLEAN_HOUSEHOLDS_SQL = "SELECT hshd_num, " + ", ".join(
    f"coalesce(nullif(trim({c}, {WHITE_SPACE_SQL}), ''), 'N/A') AS {c}" for c in S.HOUSEHOLD_ATTRIBUTES
) + " FROM households"

_TEXT_NUMERIC = ("hh_size", "children")
_HOUSEHOLD_LABELS = ["age_range", "marital", "income_range", "homeowner", "hshd_composition"]
_PRODUCT_LABELS = ["department", "commodity", "brand_ty", "natural_organic_flag"]

# Seed of the row hash that assigns lines to the training or test side.
SPLIT_SEED = 42
# Share of the hash range that goes to the test side.
TEST_FRACTION = 0.2
_HASH_BUCKETS = 1_000_000


def _split_side(row_hash):
    h = F.pmod(row_hash, F.lit(_HASH_BUCKETS))
    return F.when(h < F.lit(int(TEST_FRACTION * _HASH_BUCKETS)), F.lit("test")).otherwise(F.lit("train"))


def clean_lines(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """Cleaned labels, numbers and split side of every enriched line.

    Household and product attributes are stripped and parsed on the
    dimension tables, before the left joins, so the costly text work runs
    once per dimension record instead of once per line; a join miss then
    becomes the label 'None' or the number 0, exactly as cleaning after the
    join would give.  Only store_r and the line's own numbers are cleaned per
    line.  A line's split side is a seeded hash of its keys, its
    numeric features and its label, so equal feature rows always land on the same side.
    """
    households = h.select(
        "hshd_num",
        *[strip_ws(F.col(c)).alias(c) for c in _HOUSEHOLD_LABELS],
        *[text_to_number(F.col(c)).alias(c) for c in _TEXT_NUMERIC],
    )
    products = p.select(
        "product_num",
        *[strip_ws(F.col(c)).alias(c) for c in _PRODUCT_LABELS],
    )
    joined = t.join(households, "hshd_num", "left").join(products, "product_num", "left")
    labels = {c: F.coalesce(F.col(c), F.lit(MISSING_LABEL)) for c in _HOUSEHOLD_LABELS + _PRODUCT_LABELS}
    labels["store_r"] = category_label(F.col("store_r"))
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in S.NUMERIC}
    row_hash = F.xxhash64(F.lit(SPLIT_SEED), "basket_num", "hshd_num", "product_num", *[v for c, v in numbers.items() if c != "units"])
    return joined.select(
        *S.LINE_ID,
        *[labels[c].alias(c) for c in S.CATEGORICAL],
        *[numbers[c].alias(c) for c in S.NUMERIC],
        _split_side(row_hash).alias("split"),
    )


def coerce_numeric(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """Numeric columns of enriched lines as doubles; missing or unparsable is 0.

    hh_size and children are parsed from stripped text (so '5+' is 0);
    spend, units, week_num and year are cast, NULL becoming 0.
    """
    return clean_lines(t, h, p).select(*S.LINE_ID, *S.NUMERIC)


_NUMBER_RE_SQL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number_sql(c: str) -> str:
    if c in _TEXT_NUMERIC:
        s = f"trim({c}, {WHITE_SPACE_SQL})"
        v = f"TRY_CAST({s} AS DOUBLE)"
        return (
            f"CASE WHEN regexp_full_match({s}, '{_NUMBER_RE_SQL}') AND isfinite({v}) "
            f"THEN {v} ELSE 0.0 END AS {c}"
        )
    return f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}"


def coerce_numeric_sql(enriched_sql: str) -> str:
    cols = ", ".join(_number_sql(c) for c in S.NUMERIC)
    return f"SELECT basket_num, hshd_num, product_num, {cols} FROM ({enriched_sql})"


def normalize_categories(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """The ten categorical columns as stripped labels; NULL becomes 'None'."""
    return clean_lines(t, h, p).select(*S.LINE_ID, *S.CATEGORICAL)


def normalize_categories_sql(enriched_sql: str) -> str:
    cols = ", ".join(f"coalesce(trim({c}, {WHITE_SPACE_SQL}), 'None') AS {c}" for c in S.CATEGORICAL)
    return f"SELECT basket_num, hshd_num, product_num, {cols} FROM ({enriched_sql})"


def label_counts(normalized: DataFrame) -> DataFrame:
    """Rows per (column_name, value) of the ten categorical columns.

    One pass: the lines are unpivoted and counted with a map-side partial
    aggregation, so only one row per distinct label and column leaves each
    task.  Modes, codes and the model's label lists all derive from this
    small table.
    """
    long = normalized.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in S.CATEGORICAL])
        )
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))


def _mode(window: WindowSpec | None = None) -> Column:
    """The value with the most lines, ties to the smallest; over a window if one is given."""
    best = F.min(F.struct((-F.col("lines")).alias("order"), "value"))
    return (best if window is None else best.over(window))["value"]


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Most frequent label per column (ties to the smallest) and its 'null' replacements."""
    nulls = F.sum(F.when(F.col("value") == F.lit(NULL_TOKEN), F.col("lines")).otherwise(0))
    found = counts.groupBy("column_name").agg(_mode().alias("mode_value"), nulls.alias("_nulls"))
    replaced = F.when(F.col("mode_value") == F.lit(NULL_TOKEN), F.lit(0)).otherwise(F.col("_nulls"))
    return found.select("column_name", "mode_value", replaced.cast("bigint").alias("replaced_lines"))


def category_modes(normalized: DataFrame) -> DataFrame:
    """Most frequent label per categorical column and how many 'null' it replaces.

    Computed from :func:`label_counts`, one pass over the lines; 'null',
    'None' and '' are ordinary candidates.
    """
    return modes_from_counts(label_counts(normalized))


def _modes_body(rel: str) -> str:
    parts = []
    for c in S.CATEGORICAL:
        parts.append(
            f"""SELECT '{c}' AS column_name, m.v AS mode_value,
  CASE WHEN m.v = 'null' THEN 0 ELSE (SELECT count(*) FROM {rel} WHERE {c} = 'null') END AS replaced_lines
FROM (SELECT {c} AS v FROM {rel} GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) m"""
        )
    return "\nUNION ALL\n".join(parts)


def category_modes_sql(normalized_sql: str) -> str:
    return f"WITH norm AS ({normalized_sql})\n" + _modes_body("norm")


def impute_modes(normalized: DataFrame, modes: dict[str, str]) -> DataFrame:
    """Replace each column's exact 'null' labels by that column's mode."""
    return normalized.select(
        *[
            F.when(F.col(c) == F.lit(NULL_TOKEN), F.lit(modes[c])).otherwise(F.col(c)).alias(c)
            if c in modes
            else F.col(c)
            for c in normalized.columns
        ]
    )


def category_codes(normalized: DataFrame) -> DataFrame:
    """Code of each label, after 'null' imputation, by its sorted position within its column.

    Everything after the single counting pass runs on the small label-count
    table: 'null' counts move to the column's mode, and a window per column
    numbers the distinct labels.
    """
    mode = _mode(Window.partitionBy("column_name"))
    imputed = label_counts(normalized).select(
        "column_name", F.when(F.col("value") == F.lit(NULL_TOKEN), mode).otherwise(F.col("value")).alias("value"), "lines"
    )
    merged = imputed.groupBy("column_name", "value").agg(F.sum("lines").alias("lines"))
    order = Window.partitionBy("column_name").orderBy("value")
    return merged.select(
        "column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("code"), "lines"
    )


def category_codes_sql(normalized_sql: str) -> str:
    imputed = ", ".join(
        f"CASE WHEN {c} = 'null' THEN (SELECT mode_value FROM modes WHERE column_name = '{c}') ELSE {c} END AS {c}"
        for c in S.CATEGORICAL
    )
    unions = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM imp" for c in S.CATEGORICAL)
    return f"""
WITH norm AS ({normalized_sql}),
modes AS ({_modes_body("norm")}),
imp AS (SELECT {imputed} FROM norm),
long AS ({unions})
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
       n AS lines
FROM (SELECT column_name, value, count(*) AS n FROM long GROUP BY 1, 2)
"""


def week_start_dates(t: DataFrame) -> DataFrame:
    """Monday date of each distinct (year, week_num) on the lines."""
    weeks = t.select("year", "week_num").distinct()
    return weeks.select("year", "week_num", week_start_date(F.col("year"), F.col("week_num")).alias("purchase_date"))


WEEK_START_DATES_SQL = (
    "SELECT year, week_num, "
    + WEEK_START_SQL.format(y="year", w="week_num")
    + " AS purchase_date FROM (SELECT DISTINCT year, week_num FROM transactions)"
)


def _line_sql() -> dict[str, str]:
    from basketlens.operators.enrich import ENRICH_TRANSACTIONS_SQL

    normalized = normalize_categories_sql(ENRICH_TRANSACTIONS_SQL)
    return {
        "coerce": coerce_numeric_sql(ENRICH_TRANSACTIONS_SQL),
        "normalize": normalized,
        "modes": category_modes_sql(normalized),
        "codes": category_codes_sql(normalized),
    }


_LINE_SQL = _line_sql()
COERCE_NUMERIC_SQL = _LINE_SQL["coerce"]
NORMALIZE_CATEGORIES_SQL = _LINE_SQL["normalize"]
CATEGORY_MODES_SQL = _LINE_SQL["modes"]
CATEGORY_CODES_SQL = _LINE_SQL["codes"]
