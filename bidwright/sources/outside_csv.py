"""Read externally produced RFC 4180 CSV with headers, from a single file or a directory.

Unlike raw exports, these files must be well-formed: fields may contain line breaks, and a malformed
record raises an error instead of being quarantined. Column order may differ between files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions import fields
from bidwright.functions.columns import column, make_unique_column_names
from bidwright.functions.marketing import CALENDAR_FEATURES, RATIO_FEATURES
from bidwright.operators import exports
from bidwright.operators.lookup import Lookup
from bidwright.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from bidwright.sources.scratch import materialize_with_metrics

_BID_RESULT_COLUMNS = (
    "value_per_click_current",
    "value_per_click_pred",
    "ratio_capped",
    "bid_new",
)
_FIELD_PARSERS = {
    "row_id": lambda field: F.when(fields.is_integer(field), field.try_cast("bigint")),
    "date": fields.as_date,
    **dict.fromkeys(TEXT_COLUMNS, lambda field: field),
    **dict.fromkeys(
        (*NUMERIC_COLUMNS, *RATIO_FEATURES, *_BID_RESULT_COLUMNS),
        fields.as_finite_number,
    ),
    **dict.fromkeys(
        CALENDAR_FEATURES, lambda field: fields.as_finite_number(field).try_cast("int")
    ),
}


def read_external_csv(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Parse the CSV files once. Empty fields and unparseable dates and numbers become null.

    Standard columns are included only if every file has them. Other columns are null for files
    that lack them, and are inferred as numeric if all their values are numeric. If no file has
    `row_id`, it is generated from each row's file and position.
    """
    headers_df, column_mapping, width = _read_headers(spark, path)
    extra_columns = [
        name for name in column_mapping.values() if name not in _FIELD_PARSERS
    ]
    has_text_aggs = {
        f"has_text_{index}": F.bool_or(~fields.is_finite_number(column(name)))
        for index, name in enumerate(extra_columns)
    }
    parsed_df, metrics = materialize_with_metrics(
        _map_fields_to_columns(
            _read_records(spark, path, width), headers_df, column_mapping
        ),
        malformed=F.min(F.when(F.col("_has_surplus"), F.col("_file"))),
        **has_text_aggs,
    )
    if metrics["malformed"]:
        raise ValueError(
            f"A record of {description} has surplus fields in {metrics['malformed']}"
        )
    numeric_columns = {
        name for name, key in zip(extra_columns, has_text_aggs) if not metrics[key]
    }

    def cast_if_numeric(name: str) -> Column:
        value = column(name)
        return (
            fields.as_finite_number(value).alias(name)
            if name in numeric_columns
            else value
        )

    if "row_id" in column_mapping:
        return parsed_df.select(*map(cast_if_numeric, column_mapping.values()))
    with_ids_df = exports.with_row_ids(parsed_df, file="_file", line="_position")
    return with_ids_df.select("row_id", *map(cast_if_numeric, column_mapping.values()))


def _select_with_position(scan_df: DataFrame, content: Column) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    position = F.monotonically_increasing_id()
    return scan_df.select(
        file_path.alias("file_name"), position.alias("line_no"), content
    )


def _read_headers(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, str], int]:
    """Return the per-file headers, the header-to-column mapping and the maximum header width."""
    first_blocks_df = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    headers_df = exports.parse_file_headers(
        _select_with_position(first_blocks_df, F.col("value").alias("line_text"))
    )
    headers_df, metrics = materialize_with_metrics(
        headers_df, n_files=F.count("*"), width=F.max(F.array_size("names"))
    )
    name_counts = (
        headers_df.select(F.explode(F.array_distinct("names")))
        .groupBy("col")
        .count()
        .collect()
    )
    # If only some files have `row_id`, missing IDs must stay null instead of being generated.
    required_in_all = _FIELD_PARSERS.keys() - {"row_id"}
    n_files = metrics["n_files"]
    included = {
        name for name, n in name_counts if n == n_files or name not in required_in_all
    }
    ordered_names = [
        *(name for name in _FIELD_PARSERS if name in included),
        *sorted(included - {*_FIELD_PARSERS, ""}),
    ]
    column_mapping = make_unique_column_names(
        ordered_names, ["_file", "_position", "_has_surplus"]
    )
    return headers_df, column_mapping, metrics["width"] or 0


def _read_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read fields by position, with one column beyond the widest header to detect extra fields."""
    column_names = [f"slot_{index}" for index in range(width + 1)]
    # Set `lineSep` explicitly, since auto-detection would also normalize CRLF in quoted fields.
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in column_names)
    ).options(
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        recursiveFileLookup=True,
    )
    records_df = _select_with_position(
        reader.csv(path), F.array(*column_names).alias("fields")
    )
    return records_df.filter(~F.col("fields")[0].eqNullSafe("\r"))


def _map_fields_to_columns(
    records_df: DataFrame, headers_df: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Map fields to columns, parsing standard ones and deferring type inference for the rest."""
    header_names = F.lit(list(column_mapping)).cast("array<string>")
    positions = F.transform(
        header_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    layouts_df = headers_df.select(
        "file_name", positions.alias("places"), F.size("names").alias("width")
    )

    def get_field(position: Column) -> Column:
        text = F.get("fields", position)
        without_trailing_cr = F.when(text != "\r", F.regexp_replace(text, r"\r\z", ""))
        return F.when(position == F.col("width") - 1, without_trailing_cr).otherwise(
            text
        )

    def parse_field(index: int, name: str) -> Column:
        text = F.col("texts")[index]
        return (_FIELD_PARSERS[name](text) if name in _FIELD_PARSERS else text).alias(
            name
        )

    joined_df = Lookup.of(layouts_df, ["file_name"]).join(records_df)
    return joined_df.withColumn("texts", F.transform("places", get_field)).select(
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_position"),
        # `exists` also excludes this wide projection from whole-stage codegen, which would
        # generate a single method too large for the JVM to compile.
        F.exists(F.array(F.get("fields", F.col("width"))), F.isnotnull).alias(
            "_has_surplus"
        ),
        *(
            parse_field(index, name)
            for index, name in enumerate(column_mapping.values())
        ),
    )
