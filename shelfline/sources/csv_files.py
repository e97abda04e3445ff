"""CSV readers and writers. Column types are always declared, never inferred."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.columns import (
    CALENDAR_COLUMNS,
    DAY_PREFIX,
    EXPORT_COLUMNS,
    PANEL_KEYS,
    lowercase_column_names,
    quoted,
    require_columns,
)
from shelfline.functions.dates import SNAP_COLUMNS_BY_STATE
from shelfline.functions.parsing import NULL_MARKER
from shelfline.operators.ranking import with_row_number
from shelfline.sources.tables import create_read_session
from shelfline.workspace import require_safe_to_overwrite

# Quotes are escaped by doubling. A nullValue absent from the data keeps "" distinct from null.
READ_OPTIONS = {"escape": '"', "nullValue": "\x00"}
# Disable column pruning: Spark only checks a line's field count when it parses every column.
_CORRUPT_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed_line",
    "columnPruning": False,
}
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "static",
}

_CALENDAR_TYPES = {
    "date": "date",
    "wm_yr_wk": "bigint",
    "year": "int",
    "month": "int",
    **dict.fromkeys(SNAP_COLUMNS_BY_STATE.values(), "int"),
}


def _build_schema_from_header(
    spark: SparkSession, path: str, get_type: Callable[[str], str]
) -> str:
    """Build a DDL schema in header order, because Spark matches CSV fields by position."""
    header = spark.read.options(**READ_OPTIONS).csv(path, header=True).columns
    return ", ".join(f"{quoted(name)} {get_type(name)}" for name in header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read CSV files with a header, failing on a file whose header differs from ``schema``."""
    reader = spark.read.schema(schema).options(**READ_OPTIONS, **options)
    return reader.csv(path, header=True, enforceSchema=False)


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read every column as a string, so that invalid values can be quarantined unchanged.

    A line with more or fewer fields than the header is also kept verbatim in ``malformed_line``.
    """
    schema = (
        _build_schema_from_header(spark, path, lambda name: "string")
        + ", malformed_line string"
    )
    return read_csv(spark, path, schema, multiLine=multiline, **_CORRUPT_RECORD_OPTIONS)


def read_wide_sales(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the wide sales file: six key columns and one ``d_`` column of unit sales per day."""
    schema = _build_schema_from_header(
        spark, path, lambda name: "bigint" if name.startswith(DAY_PREFIX) else "string"
    )
    wide_df = read_csv(spark, path, schema, mode="FAILFAST", multiLine=multiline)
    require_columns(wide_df.columns, PANEL_KEYS, path)
    return wide_df


def read_calendar(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the calendar that maps day labels to dates. Headers are case-insensitive."""
    schema = _build_schema_from_header(
        spark, path, lambda name: _CALENDAR_TYPES.get(name.lower(), "string")
    )
    calendar = lowercase_column_names(
        read_csv(spark, path, schema, mode="FAILFAST", multiLine=True)
    )
    required_columns = [*CALENDAR_COLUMNS, *(name.lower() for name in extra_columns)]
    require_columns(calendar.columns, required_columns, path)
    return calendar.select(*required_columns)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_export_lines(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read headerless, usually gzipped price exports as string columns named by position.

    Each export has its own directory, named ``<name>`` or ``export_name=<name>``. A line that does
    not have five fields is also kept verbatim in ``malformed_line``.
    """
    schema = ", ".join(f"{name} string" for name in (*EXPORT_COLUMNS, "malformed_line"))
    # By default, Spark starts one listing task per directory and one read task per 32 files.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": 256 << 10,
    }
    reader = create_read_session(spark, small_file_settings).read.options(
        **READ_OPTIONS, **_CORRUPT_RECORD_OPTIONS
    )
    raw_df = reader.csv(path, schema, multiLine=multiline, recursiveFileLookup=True)
    dir_name = _percent_decode(
        F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    )
    prefix = "export_name="
    partition_value = F.when(
        dir_name.startswith(prefix),
        _percent_decode(F.substr(dir_name, F.lit(len(prefix) + 1))),
    )
    exports = raw_df.select(
        partition_value.otherwise(dir_name).alias("export_name"), "*"
    )
    # A union uses its left side's session, so this rebinds the result to the caller's session.
    return spark.createDataFrame([], exports.schema).limit(0).union(exports)


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer in overwrite mode that preserves each value's text exactly."""
    return df.write.format("csv").mode("overwrite").options(**WRITE_OPTIONS)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files that have a header, optionally partitioned by columns."""
    require_safe_to_overwrite(df.sparkSession, path)
    create_csv_writer(df).partitionBy(*partition_by).save(path, header=True)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Overwrite ``path`` with a small report as one sorted CSV file, and read it back."""
    write_csv(df.repartition(1).sortWithinPartitions(*order_by), path)
    return read_csv(df.sparkSession, path, df.schema, multiLine=True)


def write_ranking(
    scored: DataFrame, path: str, order_by: Sequence[Column | str], *, one_file: bool
) -> DataFrame:
    """Add a ``rank`` column, write the rows as CSV in rank order and read them back.

    Ranks come from a distributed sort. Output is ordered part files unless ``one_file`` is set.
    """
    ranked = with_row_number(scored, order_by, "rank").orderBy("rank")
    write_csv(ranked.coalesce(1) if one_file else ranked, path)
    return read_csv(scored.sparkSession, path, ranked.schema, multiLine=True)


def write_series_files(predictions: DataFrame, path: str) -> None:
    """Write ``date, id, sales, pred`` as one CSV file per series, for a small number of series."""
    output_df = predictions.select(
        "date", "id", "sales", "pred", F.col("id").alias("series")
    )
    write_csv(
        output_df.repartition("series").sortWithinPartitions("series", "date"),
        path,
        ["series"],
    )


def write_export(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with headerless gzip CSV using the null marker, and read it back."""
    require_safe_to_overwrite(df.sparkSession, path)
    create_csv_writer(df).save(path, compression="gzip", nullValue=NULL_MARKER)
    reader = df.sparkSession.read.options(**READ_OPTIONS)
    return reader.csv(path, df.schema, nullValue=NULL_MARKER, multiLine=True)
