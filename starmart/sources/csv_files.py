"""Read and write CSV files with headers, preserving quotes, whitespace and embedded line breaks."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, from_csv, inline, lit
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from starmart.operators.columns import column, normalize_names, quote_name
from starmart.sources import storage
from starmart.sources.errors import UnreadableDatasetError

SCHEMA_FILE = "_schema.json"

# Files with quoted line breaks are not splittable, so limit the number of rows per file instead.
ROWS_PER_FILE = 1_000_000

_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_WHOLE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\r?\z"
# Lines that a line-based reader would skip as blank or as comments.
_SKIPPED_LINE = r"^(?:\x00|(?!\r\z)[\x00-\x20]++\z)"

# Above this scale, the CSV writer would format small decimals in scientific notation, such as 1E-10.
_MAX_PLAIN_SCALE = 6

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "maxRecordsPerFile": ROWS_PER_FILE,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# With enforceSchema off, a file whose header differs from the schema fails instead of being read by position.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}


def write_csv(df: DataFrame, path: str, declare_schema: bool = True) -> None:
    """Overwrite a CSV dataset and, by default, write a sidecar schema file.

    Nulls, NaNs and empty strings are written as empty fields. Binary columns, such as photos, are hex-encoded.
    """
    if binary_columns := [
        name for name, data_type in df.dtypes if data_type == "binary"
    ]:
        df = df.withColumns({name: F.hex(column(name)) for name in binary_columns})
    df.selectExpr(*map(_field_sql, df.schema)).write.mode("overwrite").options(
        **_WRITE_OPTIONS
    ).csv(path)
    if declare_schema:
        declared_schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        storage.write_text(
            df.sparkSession, f"{path}/{SCHEMA_FILE}", declared_schema.json()
        )


def _field_sql(field: StructField) -> str:
    name = quote_name(field.name)
    data_type = field.dataType
    if isinstance(data_type, FloatType | DoubleType):
        return f"if(isnan({name}), NULL, {name}) AS {name}"
    if isinstance(data_type, DecimalType) and data_type.scale > _MAX_PLAIN_SCALE:
        return f"try_cast({name} AS string) AS {name}"
    return name


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder with ``schema``, falling back to its sidecar schema and then to string columns.

    Records end at the file's line ending outside quotes, and only empty lines are skipped. External files can be
    arbitrarily large, so they are split across tasks when a content check shows that this yields the same records.
    """
    declared_schema = read_declared_schema(spark, path)
    reader = spark.read.options(
        **{
            **READ_OPTIONS,
            "multiLine": declared_schema is not None or not _is_splittable(spark, path),
        }
    )
    return reader.schema(schema or declared_schema or text_schema(spark, path)).csv(
        path
    )


def _is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether line endings are consistent and each line is a full record, so a task can start at any line."""
    line = col("value")
    conditions = (
        ~line.rlike(_WHOLE_RECORD) | line.rlike(_SKIPPED_LINE),
        line.endswith("\r"),
        lit(True),
    )
    irregular_count, crlf_count, line_count = (
        spark.read.text(path, lineSep="\n").agg(*map(count_if, conditions)).first()
    )
    if irregular_count or crlf_count in (0, line_count):
        return not irregular_count
    # Lines without a carriage return may just be the unterminated last lines of their files.
    return spark.read.text(path, lineSep="\r\n").filter(line.contains("\n")).isEmpty()


def sample_csv(
    spark: SparkSession, path: str, schema: StructType, fraction: float
) -> DataFrame:
    """Return a rough sample for planning, parsing only sampled lines. Headers and malformed records yield nulls."""
    lines_df = spark.read.text(path).sample(fraction, seed=0)
    return lines_df.select(
        inline(
            array(
                from_csv("value", lit(schema.toDDL()), {"escape": _DIALECT["escape"]})
            )
        )
    )


def read_declared_schema(spark: SparkSession, path: str) -> StructType | None:
    """Read the sidecar schema written by :func:`write_csv`, or return None if there is none."""
    schema_path = f"{path}/{SCHEMA_FILE}"
    if not (storage.is_folder(spark, path) and storage.exists(spark, schema_path)):
        return None
    return StructType.fromJson(json.loads(storage.read_text(spark, schema_path)))


def text_schema(spark: SparkSession, path: str) -> StructType:
    """Build an all-string schema from the header, so that codes such as ``00420`` are preserved.

    Headers that normalize to the same name are rejected here, before Spark can silently add numeric suffixes.
    """
    header = spark.read.options(**{**READ_OPTIONS, "header": False}).csv(path).first()
    if not header:
        raise UnreadableDatasetError(f"{path} has no header")
    names = [name or f"_c{position}" for position, name in enumerate(header)]
    normalize_names(names)
    return StructType([StructField(name, StringType()) for name in names])
