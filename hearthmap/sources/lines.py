"""Read raw CSV lines, then parse and validate them against a file format.

Spark's CSV reader skips empty lines and repairs malformed quoting, so it cannot account for every input line. This
module reads files as text and splits them with column expressions, so each line is parsed or rejected with a reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.sources.dataset import SCHEMAS
from hearthmap.sources.files import HadoopFileSystem
from hearthmap.sources.schemas import NULL_MARKER, Field, FileFormat

# Matches a quoted field ending at its closing quote, or a field that does not start with a quote, followed by a comma.
_CSV_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def read_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read files as ``line_id``, ``file_name``, ``line_text`` rows. Each file may be a directory of part files."""
    unique_names = sorted(set(file_names))
    missing_files = set(unique_names).difference(
        HadoopFileSystem(spark, folder).names_in(folder)
    )
    if missing_files:
        raise FileNotFoundError(f"{folder} has no {', '.join(sorted(missing_files))}")
    if not unique_names:
        return spark.createDataFrame([], SCHEMAS["pp_lines"])
    path_segments = expr(
        "split(url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B')), '/')"
    )
    parent_name = path_segments[0]
    base_name = path_segments[1]
    return spark.read.text([f"{folder}/{name}" for name in unique_names]).select(
        monotonically_increasing_id().alias("line_id"),
        when(base_name.isin(unique_names), base_name)
        .otherwise(parent_name)
        .alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse ``line_text`` into typed columns and add the ``problem`` and ``bad_fields`` validation columns.

    ``problem`` is null for an accepted line, ``shape`` if the line does not split into the expected fields, and
    otherwise the name of the first invalid field. ``bad_fields`` lists all invalid fields, and is null for ``shape``.
    """
    tokenised = with_columns_evaluated_once(
        lines,
        {
            "_texts": expr(
                _split_quoted_fields_sql()
                if file_format.quoted
                else "split(line_text, ',')"
            )
        },
    )
    length_checked = tokenised.withColumn(
        "_texts", expr(f"if(size(_texts) = {len(file_format.fields)}, _texts, NULL)")
    )
    raw_fields = length_checked.selectExpr(
        "*",
        *[
            f"_texts[{position}] AS {name}"
            for position, name in enumerate(file_format.names)
        ],
    )
    return cast_and_validate_fields(raw_fields, file_format.fields).selectExpr(
        *lines.columns,
        *file_format.names,
        "if(_texts IS NULL, 'shape', get(bad_fields, 0)) AS problem",
        "if(_texts IS NULL, NULL, bad_fields) AS bad_fields",
    )


def cast_and_validate_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the columns named by ``fields`` to their types, and list those that fail validation in ``bad_fields``.

    Trailing spaces are trimmed first. Invalid values become null.
    """
    trim_exprs, cast_exprs, error_exprs = {}, {}, []
    for field in fields:
        text_column = f"_{field.name}"
        trim_exprs[text_column] = expr(f"rtrim(string({field.name}))")
        cast_exprs[field.name] = expr(
            f"if({text_column} = r'{NULL_MARKER}', NULL, {field.conversion.replace('@', text_column)})"
        )
        is_allowed_null = (
            f"coalesce({text_column}, '') IN ('', r'{NULL_MARKER}')"
            if field.nullable
            else "false"
        )
        error_exprs.append(
            f"if({field.name} IS NOT NULL OR {is_allowed_null}, '', '{field.name}')"
        )
    typed = with_columns_evaluated_once(df.withColumns(trim_exprs), cast_exprs)
    return typed.withColumn(
        "bad_fields", expr(f"array_remove(array({', '.join(error_exprs)}), '')")
    ).drop(*trim_exprs)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnull("problem"))


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason, in the quarantine table schema."""
    file_name_expr = (
        "file_name" if "file_name" in parsed.columns else "string(NULL) AS file_name"
    )
    return parsed.filter(isnotnull("problem")).selectExpr(
        "line_id", file_name_expr, "line_text", "problem"
    )


def _split_quoted_fields_sql() -> str:
    """Build a SQL expression that splits ``line_text`` into unquoted fields, or is null if the quoting is malformed.

    Nearly all lines quote every field and have no embedded quotes. These take a fast path that avoids regex parsing.
    """
    newline_delimited = r"""replace(concat('",', line_text, ',"'), '","', '\n')"""
    inner_fields = rf"transform(array(split({newline_delimited}, '\n')), parts -> slice(parts, 2, size(parts) - 2))[0]"
    unquote = """field -> if(field LIKE '"%', replace(substr(field, 2, char_length(field) - 2), '""', '"'), field)"""
    return rf"""CASE
        WHEN NOT contains({newline_delimited}, '"') THEN {inner_fields}
        WHEN regexp_replace(concat(line_text, ','), r'\G{_CSV_FIELD_PATTERN}', '') = ''
        THEN transform(regexp_extract_all(concat(line_text, ','), '{_CSV_FIELD_PATTERN}'), {unquote}) END"""
