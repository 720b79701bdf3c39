"""Read, parse and validate raw CDR text: headerless lines of eight tab-separated fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from cdrwatch.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_finite_sql
from cdrwatch.functions.sql import list_sql, aliased_columns, quote_columns
from cdrwatch.operators.joins import join_lookup
from cdrwatch.schema import ACTIVITIES, FIELD_TYPES, FIELDS, KEY_FIELDS
from cdrwatch.sources.scratch import collect_bounded, materialise

MAX_FILE_NAMES = 100_000

_FIELD_PATTERNS = [INTEGER_PATTERN] * len(KEY_FIELDS) + [DECIMAL_PATTERN] * len(
    ACTIVITIES
)
_LINE_PATTERN = (
    r"\A" + r"\t".join(f"(?:{pattern})?" for pattern in _FIELD_PATTERNS) + r"\z"
)
# Fast path: a line with a timestamp and only numbers too short to overflow can be validated without casting.
_SHORT_DECIMAL = r"-?[0-9]{1,99}+(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,2}+)?"
_FAST_PATH_PATTERN = rf"\A[0-9]{{0,18}}+\t[0-9]{{1,18}}+\t[0-9]{{0,9}}+(?:\t(?:{_SHORT_DECIMAL})?){{{len(ACTIVITIES)}}}+\z"

# Large files are split into blocks; these columns identify the file and block offset each line was read from.
BLOCK_COLUMNS = ("block_file", "block_start")
BLOCK_SQL = (
    "_metadata.file_path AS block_file",
    "_metadata.file_block_start AS block_start",
)
_FILE_COLUMNS = (
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    *BLOCK_SQL,
    "value AS line_text",
)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files in a directory or glob pattern as `line_id, file_name, line_text`.

    `line_id` is the 1-based line number within each file.
    """
    return number_file_lines(spark.read.text(path).selectExpr(*_FILE_COLUMNS))


def stream_line_files(
    spark: SparkSession, path: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream lines from existing and new text files in a directory or glob pattern, oldest files first."""
    file_stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path
    )
    return file_stream.selectExpr(*_FILE_COLUMNS)


def number_file_lines(lines: DataFrame, blocks_path: str | None = None) -> DataFrame:
    """Add line numbers to a file scan and return `line_id, file_name, line_text`."""
    return with_line_numbers(lines, blocks_path).select(
        "line_id", "file_name", "line_text"
    )


def with_line_numbers(lines: DataFrame, blocks_path: str | None = None) -> DataFrame:
    """Replace the block columns with `line_id`, the 1-based line number within each file.

    Per-block line counts are materialised, at `blocks_path` if given. Lines are shuffled only if that lookup
    table is too large to broadcast.

    `lines` must come directly from a file scan, where a single task reads each block in order. The input is
    scanned twice, and both scans must produce the same file splits. Spark derives the split size for small
    inputs from the core count, so set `spark.sql.files.minPartitionNum` when the number of executors can
    change. Mismatched splits raise an error.
    """
    indexed = lines.withColumns(
        {"_place": monotonically_increasing_id(), "block_file": xxhash64("block_file")}
    )
    line_offset_expr = (
        "sum(n_lines) OVER (PARTITION BY block_file ORDER BY block_start) - n_lines"
    )
    block_offsets = (
        indexed.groupBy(*BLOCK_COLUMNS)
        .agg(*aliased_columns(n_lines="count(*)", first_place="min(_place)"))
        .selectExpr("*", f"{line_offset_expr} AS lines_before")
    )
    line_id_expr = """IF(_place - first_place BETWEEN 0 AND n_lines - 1, lines_before + _place - first_place + 1,
                    raise_error('The files were cut into blocks differently by two scans'))"""
    joined = join_lookup(
        indexed, materialise(block_offsets, blocks_path), BLOCK_COLUMNS, "left"
    )
    return joined.selectExpr(
        *quote_columns(lines.drop(*BLOCK_COLUMNS).columns), f"{line_id_expr} AS line_id"
    )


def collect_file_names(lines: DataFrame) -> list[str]:
    """Collect the distinct source file names, sorted in byte order."""
    return sorted(
        name
        for (name,) in collect_bounded(
            lines.select("file_name").distinct(), MAX_FILE_NAMES, "files"
        )
    )


def first_line_sql(payload_expr: str) -> str:
    """Return SQL that extracts the text before the first CR or LF, treating a null payload as an empty string."""
    return f"substring_index(substring_index(coalesce({payload_expr}, ''), '\n', 1), '\r', 1)"


def split_fields_sql(line_expr: str) -> str:
    """Return SQL that splits a line on tabs, preserving empty fields."""
    return f"split({line_expr}, '\t', -1)"


def parse_lines(lines: DataFrame, line_expr: str = "line_text") -> DataFrame:
    """Parse each line, adding its eight typed fields, `n_fields` and a validation failure `reason`.

    Empty fields are parsed as null. `reason` is null for valid lines; otherwise it is the first failed check:

    - `no_time`: the second field is missing or empty;
    - `field_count`: the line doesn't have exactly eight fields;
    - `bad_number`: a non-empty field isn't an integer in range for its type (first three fields)
      or a finite decimal (last five fields).
    """
    # Failed casts are slow, so only cast fields when the whole line matches the expected format.
    cast_exprs = [
        f"IF(_shaped AND _fields[{index}] != '', try_cast(_fields[{index}] AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    ]
    range_checks = [
        f"({name} IS NOT NULL OR _fields[{index}] = '')"
        for index, name in enumerate(KEY_FIELDS)
    ]
    range_checks += [is_finite_sql(f"coalesce({name}, 0)") for name in ACTIVITIES]
    reason_expr = f"""CASE WHEN coalesce(get(_fields, 1), '') = '' THEN 'no_time'
                      WHEN size(_fields) != {len(FIELDS)} THEN 'field_count'
                      WHEN NOT (_shaped AND {' AND '.join(range_checks)}) THEN 'bad_number' END"""
    struct_expr = f"struct({list_sql(FIELDS)}, size(_fields) AS n_fields, {reason_expr} AS reason)"
    # `inline` blocks predicate pushdown, which would otherwise split the line again for every field reference.
    return (
        lines.selectExpr("*", f"{line_expr} AS _line")
        .selectExpr(
            "*",
            f"{split_fields_sql('_line')} AS _fields",
            f"_line RLIKE r'{_LINE_PATTERN}' AS _shaped",
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr(*quote_columns(lines.columns), f"inline(array({struct_expr}))")
    )


def find_invalid_lines(lines: DataFrame, line_expr: str = "line_text") -> DataFrame:
    """Return invalid rows with `reason` and `n_fields` appended. Only lines that fail the fast-path check are parsed."""
    candidates = lines.filter(f"NOT {line_expr} RLIKE r'{_FAST_PATH_PATTERN}'")
    return (
        parse_lines(candidates, line_expr)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason", "n_fields")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the first line of each message's `payload`; later lines are ignored."""
    return parse_lines(messages, first_line_sql("payload"))
