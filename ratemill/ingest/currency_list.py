"""Load the manually maintained currency list from CSV, and merge new versions into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.operators.extremes import last_per_key
from ratemill.sources.csv_files import DIALECT
from ratemill.sources.inputs import read_source
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

CSV_SCHEMA = "currency_code string, currency_name string, region string, currency_symbol string, is_major string"
ATTRIBUTE_COLUMNS = ("currency_name", "region", "currency_symbol", "is_major")

# Accepted values of the `is_major` flag, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

# Spark's CSV parser tolerates unescaped quotes, so line syntax is validated separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIVE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{4}}\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a single UTF-8 file, with a `line_id` that increases in file order."""
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )


def parse_currency_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into five typed fields and a `problem` column, which is null for valid lines."""
    text = F.regexp_replace("line_text", r"\r\z", "")
    record = F.when(
        text.rlike(_FIVE_FIELDS_PATTERN), F.from_csv(text, CSV_SCHEMA, DIALECT)
    )
    flag = F.lower(F.trim("record.is_major"))
    parse_error = F.when(F.col("record").isNull(), "not_five_fields").when(
        ~flag.isin("", *TRUE_VALUES, *FALSE_VALUES), "bad_flag"
    )
    return lines_df.withColumn("record", record).select(
        "line_id",
        "line_text",
        "record.currency_code",
        "record.currency_name",
        "record.region",
        "record.currency_symbol",
        F.when(flag != "", flag.isin(*TRUE_VALUES)).alias("is_major"),
        parse_error.alias("problem"),
    )


def get_valid_currencies(parsed_df: DataFrame) -> DataFrame:
    """Return valid rows, keeping duplicate codes. Headers fail the flag check and blank lines fail the field count."""
    return parsed_df.filter(F.col("problem").isNull()).select(
        "line_id", "currency_code", *ATTRIBUTE_COLUMNS
    )


def load_currencies(
    warehouse: Warehouse, lines_df: DataFrame, one_per_code: bool = False
) -> DataFrame:
    """Overwrite the stored currency list with the valid lines, and quarantine the malformed ones.

    If `one_per_code` is set, keep only the last line for each code and drop rows with a null code.
    """
    parsed_df = parse_currency_lines(lines_df)
    malformed_df = parsed_df.filter(F.col("problem").isNotNull()).select(
        "line_id", "line_text", "problem"
    )
    warehouse.store("quarantine", "currency_lines", malformed_df)
    valid_df = get_valid_currencies(parsed_df)
    return warehouse.currency_list().replace(
        _deduplicate_by_code(valid_df) if one_per_code else valid_df
    )


def _deduplicate_by_code(currencies_df: DataFrame) -> DataFrame:
    return last_per_key(
        currencies_df.filter("currency_code IS NOT NULL"),
        ["currency_code"],
        ["line_id"],
    )


def diff_currency_lists(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify each code as added, changed, removed or unchanged, and return it with its new attributes.

    The last incoming line for each code is used. A code is unchanged only if all its stored rows match that line.
    """
    has_code = F.col("currency_code").isNotNull()
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    old_df = stored_df.filter(has_code).groupBy("currency_code")
    old_df = old_df.agg(
        F.min(attributes).alias("lowest"), F.max(attributes).alias("highest")
    )
    new_df = _deduplicate_by_code(incoming_df)
    change_type = (
        F.when(F.col("lowest").isNull(), "added")
        .when(F.col("line_id").isNull(), "removed")
        .when(
            (F.col("lowest") == attributes) & (F.col("highest") == attributes),
            "unchanged",
        )
        .otherwise("changed")
    )
    return old_df.join(new_df, "currency_code", "full").select(
        "currency_code", change_type.alias("change_type"), *ATTRIBUTE_COLUMNS
    )


def merge_edition(
    warehouse: Warehouse, stored_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Write the change report, then the merged currency list with one row per code. Return the report."""
    valid_df = get_valid_currencies(parse_currency_lines(lines_df))
    changes_df = warehouse.store(
        "audit", "currency_changes", diff_currency_lists(stored_df, valid_df)
    )
    merged_df = changes_df.filter(F.col("change_type") != "removed").withColumn(
        "line_id", F.lit(None).cast("bigint")
    )
    warehouse.currency_list().replace(merged_df)
    return changes_df


def load_currency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines in `data_dir` into a currency table, and return the written rows."""
    return load_currencies(
        create_scratch_warehouse(spark),
        read_source(spark, data_dir, "currency_csv_lines"),
    )


def merge_currency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV lines in `data_dir` into its currency list, and return the change report."""
    stored_df = read_source(spark, data_dir, "currency_meta")
    lines_df = read_source(spark, data_dir, "currency_csv_lines")
    return merge_edition(create_scratch_warehouse(spark), stored_df, lines_df)
