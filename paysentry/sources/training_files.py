"""Read and write labelled CSV training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysentry.functions.fields import all_of
from paysentry.functions.numbers import try_parse_as
from paysentry.functions.times import parse_sender_time
from paysentry.schemas import TEXT, TRAINING_RECORD, build_schema

# Matches an optional quoted section (possibly unterminated), then anything up to the next comma.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?+)?+([^,]*+)'


def read_training_csv(
    spark: SparkSession, path: str, schema: StructType = TRAINING_RECORD
) -> DataFrame:
    """Read all CSV files under `path` and parse them with `parse_training_lines`."""
    lines = spark.read.text(path, recursiveFileLookup=True).toDF("line_text")
    return parse_training_lines(lines, schema)


def parse_training_lines(
    lines: DataFrame, schema: StructType = TRAINING_RECORD
) -> DataFrame:
    """Replace `line_text` with typed columns, matching CSV fields to `schema` by position.

    Exports are often concatenated, so header rows are skipped anywhere in the input, as are blank
    lines. Malformed lines never fail the read: empty, missing or unparseable fields become null and
    extra fields are dropped. Spark's built-in CSV reader would fail on too many fields.
    """
    line = F.concat(F.lit(","), "line_text")
    quoted, plain = (
        F.slice(
            F.regexp_extract_all(line, F.lit(_CSV_FIELD_PATTERN), group), 1, len(schema)
        )
        for group in (1, 2)
    )
    fields = F.zip_with(quoted, plain, _unquote_field)
    raw_values = {
        name: F.get("_fields", index) for index, name in enumerate(schema.names)
    }
    parsed_cols = [
        (
            parse_sender_time(raw_values[field.name]).alias("event_time")
            if field.name == "Timestamp"
            else try_parse_as(
                _empty_to_null(raw_values[field.name]), field.dataType
            ).alias(field.name.lower())
        )
        for field in schema
    ]
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    # The explode stops Spark from re-splitting the line for each field in the header filter.
    return (
        lines.filter(F.col("line_text").rlike(r"\S"))
        .select(*passthrough_cols, F.explode(F.array(fields)).alias("_fields"))
        .filter(~all_of(value.eqNullSafe(name) for name, value in raw_values.items()))
        .select(*passthrough_cols, *parsed_cols)
    )


def schema_from_header(spark: SparkSession, path: str) -> StructType:
    """Build a schema from the CSV header, for exports with different or reordered columns."""
    names = spark.read.csv(path, header=True, recursiveFileLookup=True).columns
    known_types = {field.name: field.dataType for field in TRAINING_RECORD}
    return build_schema(**{name: known_types.get(name, TEXT) for name in names})


def write_training_files(lines: DataFrame, path: str) -> None:
    """Write `line_text` to a new directory, partitioned by `file_name`.

    Each file becomes a directory of part files, so large files are written and read in parallel.
    Names that a file system might reject are replaced with their SHA-256 hash.
    """
    name = F.col("file_name")
    safe_name = F.when(name.rlike(r"\A[\w.-]{1,200}\z"), name).otherwise(
        F.sha2(name, 256)
    )
    lines.select("line_text", safe_name.alias("file")).write.partitionBy("file").text(
        path
    )


def _unquote_field(quoted: Column, plain: Column) -> Column:
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), plain)


def _empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
