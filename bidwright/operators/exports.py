"""Parse CSV exports whose schema varies between files.

The input is a DataFrame of lines: `file_name`, `line_no` and `line_text`. Each file's header is
found by aggregation and joined back to its lines, so no task has to hold a whole file and one
large export is parsed with the same parallelism as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions import fields
from bidwright.functions.columns import make_unique_column_names, map_literal
from bidwright.functions.numeric import total
from bidwright.model.roles import infer_feature_role
from bidwright.operators.cleaning import is_complete
from bidwright.operators.frames import collect_at_most, repartition_if_small
from bidwright.operators.lookup import Lookup
from bidwright.operators.ranking import with_cumulative_sum, get_top_n_per_group
from bidwright.operators.row_ids import mark_synthetic_id
from bidwright.schema import (
    METADATA_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SNAPSHOT_COLUMNS,
)

BLANK = "blank"
HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Ordered from narrowest to widest. A column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "bigint", "double", "string")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `header_line_no` and column `names`.

    The header is the first non-empty line after stripping any byte-order mark. `names` is null if
    the header is missing or has malformed quoting.
    """
    text = F.col("line_text")
    text = F.when(
        text.startswith(fields.BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    first_line = F.min(F.when(text != "", F.struct("line_no", text.alias("text"))))
    return (
        lines.groupBy("file_name")
        .agg(first_line.alias("first"))
        .select(
            "file_name",
            F.col("first.line_no").alias("header_line_no"),
            F.transform(
                fields.split_record(F.col("first.text")), fields.unescape
            ).alias("names"),
        )
    )


def classify_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Inner-join lines to `headers`, split them into `fields` and assign each a `status`.

    A record is rejected if it or its header has malformed quoting, or if it has too many fields.
    """
    line_no = F.col("line_no")
    header_line_no = F.col("header_line_no")
    is_record = (line_no > header_line_no) & (F.col("line_text") != "")
    fits_header = F.array_size("fields") <= F.array_size("names")
    status = (
        F.when(is_record, F.when(fits_header, ACCEPTED).otherwise(REJECTED))
        .when(line_no == header_line_no, HEADER)
        .otherwise(BLANK)
    )
    # Wrap the split in a generator so that status filters reuse it instead of re-evaluating it.
    split_fields = F.explode(F.array(fields.split_record(F.col("line_text"))))
    return (
        headers.join(repartition_if_small(lines), "inner")
        .withColumn("fields", split_fields)
        .withColumn("status", status)
    )


def filter_by_status(lines: DataFrame, *statuses: str) -> DataFrame:
    """Filter classified lines to the given statuses."""
    return lines.filter(F.col("status").isin(*statuses))


def check_headers(
    lines: DataFrame, required: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Validate each file's header against `required`, reporting missing and extra columns."""
    names = F.array_remove(F.coalesce("names", F.array()), "")
    missing = F.array_except(F.lit(list(required)), names)
    extra = F.array_except(names, F.lit(list(required)))

    def format_list(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.array_join(values, "|"))

    return parse_file_headers(lines).select(
        "file_name",
        (F.size(missing) == 0).alias("is_valid"),
        F.size(missing).alias("n_missing"),
        format_list(missing).alias("missing_columns"),
        format_list(extra).alias("extra_columns"),
    )


def preview(lines: DataFrame, n_records: int = 5) -> DataFrame:
    """Return each file's shape, column names and first `n_records` accepted records.

    A file with no accepted records gets a single row with `record_no` 0.
    """
    headers = _build_file_lookup(parse_file_headers(lines))
    counts = (
        filter_by_status(classify_lines(lines, headers), ACCEPTED)
        .groupBy("file_name")
        .agg(F.count("*").alias("n_rows"), F.max("line_no").alias("last_line_no"))
    )
    file_stats = _build_file_lookup(
        headers.table.join(counts, "file_name", "left").fillna({"n_rows": 0})
    )
    # Every later record takes up a line, which puts an upper bound on the line numbers of the
    # first `n_records`. Filtering on that bound means only a few lines are parsed a second time.
    is_candidate = F.col("line_no") <= F.col("last_line_no") - (
        F.col("n_rows") - n_records
    )
    records = filter_by_status(
        classify_lines(lines, file_stats).filter(is_candidate), ACCEPTED
    ).select("file_name", "line_no", "line_text")
    first_records = get_top_n_per_group(
        records, ["file_name"], ["line_no"], n_records, "record_no"
    )
    return file_stats.table.join(first_records, "file_name", "left").select(
        "file_name",
        F.coalesce("record_no", F.lit(0)).alias("record_no"),
        "line_text",
        "n_rows",
        F.coalesce(F.array_size("names"), F.lit(0)).alias("n_columns"),
        F.array_join("names", "|").alias("column_names"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the type and feature role of each column in each file, using all of its values."""
    field = F.col("field")
    is_value = F.col("is_record") & (field != "")
    type_index = (
        F.when(~is_value, _INFERRED_TYPES.index("empty"))
        .when(fields.is_integer(field), _INFERRED_TYPES.index("bigint"))
        .when(fields.is_finite_number(field), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    headers = _build_file_lookup(parse_file_headers(lines))
    # Include the header line so that columns with no values still appear in the output.
    column_stats = (
        filter_by_status(classify_lines(lines, headers), HEADER, ACCEPTED)
        .withColumn("is_record", F.col("line_no") > F.col("header_line_no"))
        .select(
            "file_name", "is_record", F.posexplode("fields").alias("position", "field")
        )
        .groupBy("file_name", "position")
        .agg(F.count_if(is_value).alias("n_values"), F.max(type_index).alias("width"))
    )
    return (
        column_stats.join(headers.hinted(), "file_name")
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            F.get("names", F.col("position")).alias("column_name"),
            "n_values",
            F.lit(list(_INFERRED_TYPES))[F.col("width")].alias("inferred_type"),
        )
        .withColumn(
            "role",
            infer_feature_role(
                F.col("column_name"), F.col("inferred_type") == "string"
            ),
        )
    )


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its `status`, parsing accepted records into the snapshot schema.

    Fields are matched by exact header name, using the first occurrence of a duplicate. Unparseable
    dates and numbers become null. Unknown columns are kept as strings in the `extras` map.
    """
    return _map_fields_to_schema(lines, parse_file_headers(lines))


def get_accepted_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted records from the output of `parse_typed_lines`."""
    return filter_by_status(parsed_lines, ACCEPTED).drop("status", "line_text")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines, with their raw text, from the output of `parse_typed_lines`."""
    return filter_by_status(parsed_lines, REJECTED).select(
        "file_name", "line_no", "line_text"
    )


def summarize_files(parsed_lines: DataFrame) -> DataFrame:
    """Summarize the output of `parse_typed_lines` by file.

    Reports record counts, plus the date range, cost and revenue of the complete records.
    """
    complete = is_complete()
    return parsed_lines.groupBy("file_name").agg(
        F.count_if(F.col("status").isin(ACCEPTED, REJECTED)).alias("n_records"),
        F.count_if(F.col("status") == REJECTED).alias("n_rejected"),
        F.count_if(complete).alias("n_kept"),
        F.min(F.when(complete, F.col("date"))).alias("first_date"),
        F.max(F.when(complete, F.col("date"))).alias("last_date"),
        total(F.when(complete, F.col("cost"))).alias("cost"),
        total(F.when(complete, F.col("revenue"))).alias("revenue"),
    )


def coerce_numbers(
    lines: DataFrame, columns: Sequence[str] = (*MEASURE_COLUMNS, "bid_old")
) -> DataFrame:
    """Coerce `columns` of each accepted record to numbers, counting the values defaulted to 0."""
    headers = parse_file_headers(lines).withColumn(
        "positions", _header_positions(F.lit(list(columns)))
    )
    numeric_df = filter_by_status(
        classify_lines(lines, _build_file_lookup(headers)), ACCEPTED
    ).withColumns(
        {
            name: fields.as_number(_field_at(F.col("positions")[index]))
            for index, name in enumerate(columns)
        }
    )
    return numeric_df.select(
        "file_name",
        "line_no",
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in columns],
        sum(F.col(name).isNull().cast("int") for name in columns).alias("n_replaced"),
    )


def adapt_platform_records(
    lines: DataFrame, aliases: DataFrame, max_aliases: int = 10_000
) -> DataFrame:
    """Map accepted records from files with ad platform column names to the snapshot schema.

    `aliases` maps each `header_name` to a `standard_name` and a unit conversion `divisor`. If
    several fields map to one column, the leftmost is used. Aliases are inlined as literals in the
    query plan, so more than `max_aliases` is treated as the wrong table and raises an error.
    """
    alias_rows = collect_at_most(aliases, max_aliases, "header aliases")
    name_map = map_literal(
        {row.header_name: row.standard_name for row in alias_rows}, "string"
    )
    divisor_map = map_literal(
        {row.header_name: row.divisor for row in alias_rows}, "double"
    )
    mapped_columns = {
        "names": F.transform("names", lambda name: F.coalesce(name_map[name], name)),
        "divisors": F.transform(
            "names", lambda name: F.coalesce(divisor_map[name], F.lit(1.0))
        ),
    }
    headers = parse_file_headers(lines).filter(
        F.arrays_overlap("names", F.map_keys(name_map))
    )
    return get_accepted_records(
        _map_fields_to_schema(lines, headers.withColumns(mapped_columns))
    )


def promote_extra_columns(
    records: DataFrame, reference_df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Flatten the `extras` map into top-level columns that pass through cleaning to the model.

    A column is promoted if it appears in `reference_df`, and is numeric if all its values there
    are. The source header name is stored in the column metadata, since a column may be renamed to
    avoid a collision. An export's own `row_id` is not yet validated and becomes `source_row_id`.
    """
    text_flags = (
        reference_df.select(F.explode("extras").alias("name", "text"))
        .filter(~F.col("name").isin(*ignore))
        .groupBy("name")
        .agg(F.bool_or(~fields.is_finite_number(F.col("text"))))
    )
    # The flag is None for an all-null column.
    has_text = dict(text_flags.collect())
    names = make_unique_column_names(
        sorted(has_text), (*records.columns, *ignore, *METADATA_COLUMNS)
    )
    if "row_id" in names:
        names["row_id"], has_text["row_id"] = "source_row_id", True

    def extract_column(header: str) -> Column:
        if has_text[header] is None:
            value = F.lit(None).cast("double")
        else:
            text = F.try_element_at("extras", F.lit(header))
            value = text if has_text[header] else fields.as_finite_number(text)
        metadata = {"header_name": header, "unfilled": has_text[header] is None}
        return value.alias(names[header], metadata=metadata)

    return records.select("*", *map(extract_column, names)).drop("extras")


def get_source_header_names(df: DataFrame) -> dict[str, str]:
    """Map each column added by `promote_extra_columns` to its source header name."""
    return {
        f.name: f.metadata["header_name"]
        for f in df.schema
        if "header_name" in f.metadata
    }


def get_empty_extra_columns(df: DataFrame) -> list[str]:
    """Return the extra columns for which `promote_extra_columns` found no values."""
    return [field.name for field in df.schema if field.metadata.get("unfilled")]


def with_row_ids(
    records: DataFrame, file: str = "file_name", line: str = "line_no"
) -> DataFrame:
    """Add a synthetic `row_id` ordered by file name, then line, without sorting the records."""
    line_ranges = records.groupBy(file).agg(
        F.min(line).alias("first"), F.max(line).alias("last")
    )
    end_ids = with_cumulative_sum(
        line_ranges, [], [file], F.col("last") - F.col("first") + 1, "end"
    )
    offsets = end_ids.select(file, (F.col("end") - F.col("last")).alias("_offset"))
    row_id = mark_synthetic_id(F.col("_offset") + F.col(line))
    return Lookup.of(offsets, [file]).join(records).select(row_id, "*").drop("_offset")


def _map_fields_to_schema(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines as in `parse_typed_lines`, using `headers` and their optional `divisors`."""
    extra_names = F.array_except("names", F.lit(list(SNAPSHOT_COLUMNS)))
    layouts = headers.withColumns(
        {
            "positions": _header_positions(F.lit(list(SNAPSHOT_COLUMNS))),
            "extra_positions": F.map_from_arrays(
                extra_names, _header_positions(extra_names)
            ),
        }
    )

    def parse_column(name: str) -> Column:
        position = F.col("positions")[SNAPSHOT_COLUMNS.index(name)]
        if name == "date":
            return fields.as_date(_field_at(position))
        if name not in NUMERIC_COLUMNS:
            return fields.empty_to_null(_field_at(position))
        number = fields.as_finite_number(_field_at(position))
        return (
            number / F.get("divisors", position)
            if "divisors" in headers.columns
            else number
        )

    extras = F.transform_values(
        "extra_positions", lambda _, pos: fields.empty_to_null(_field_at(pos))
    )
    return (
        classify_lines(lines, _build_file_lookup(layouts))
        .withColumn("fields", F.when(F.col("status") == ACCEPTED, F.col("fields")))
        .select(
            "file_name",
            "line_no",
            "status",
            *[parse_column(name).alias(name) for name in SNAPSHOT_COLUMNS],
            extras.alias("extras"),
            F.when(F.col("status") == REJECTED, F.col("line_text")).alias("line_text"),
        )
    )


def _build_file_lookup(table: DataFrame) -> Lookup:
    return Lookup.of(table, ["file_name"])


def _header_positions(column_names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1."""
    return F.transform(
        column_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )


def _field_at(position: Column) -> Column:
    return F.get("fields", position)
