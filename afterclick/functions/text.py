"""Parsers for request strings, outbound file names and outbound lines. Malformed input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    rpad,
    when,
    xxhash64,
)

# The URL parameter that holds the secondary ad network's click id, and the pattern that captures the id.
URL_ID_PARAMETER = "msclkid"
URL_ID_PATTERN = r"msclkid=(\w+)"

# An outbound file name encodes the target API, profile, batch limit in MB and partition day.
_OUTBOUND_NAME_PATTERN = r"\Aoutbound/API\[([A-Za-z]+)\]_config\[([A-Za-z]+)\]_size\[\d+(?:\.\d+)?\]_(\d{8})\.ndjson\z"
_OUTBOUND_TAGS = ("api", "env", "partition_day")
_SIZE_TAG_PATTERN = r"size\[([0-9]+)(?:\.([0-9]+))?\]"
DEFAULT_BATCH_MB = 4

_MAX_BIGINT = 2**63 - 1
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def regexp_extract_or_null(column: str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return nullif(regexp_extract(column, pattern, group), lit(""))


def extract_url_click_id(parameter: str = URL_ID_PARAMETER) -> Column:
    """Extract the secondary network's click id from ``request``. A substring check skips the regex for most rows."""
    return when(
        col("request").contains(f"{parameter}="),
        regexp_extract_or_null("request", rf"{parameter}=(\w+)"),
    )


def extract_url_id_parameter(parameter: str = URL_ID_PARAMETER) -> Column:
    """Extract from ``request`` only the ``name=value`` pair matched by ``extract_url_click_id``."""
    return concat(lit(f"{parameter}="), extract_url_click_id(parameter))


def parse_outbound_tags(file_name: str = "file_name") -> dict[str, Column]:
    """Parse ``api``, ``env`` and ``partition_day`` from an outbound file name. All are null if it is malformed."""
    return {
        tag: regexp_extract_or_null(file_name, _OUTBOUND_NAME_PATTERN, group)
        for group, tag in enumerate(_OUTBOUND_TAGS, start=1)
    }


def daily_export_file_name(
    api: Column | str, env: Column | str, day: Column | str
) -> Column:
    """Build the file name under which the uploader receives the daily export for ``day``."""
    size_tag = lit(f"]_size[{DEFAULT_BATCH_MB}]_")
    return concat(
        lit("outbound/API["), api, lit("]_config["), env, size_tag, day, lit(".ndjson")
    )


def parse_batch_limit_bytes(file_name: str = "file_name") -> Column:
    """Parse the first size tag as whole bytes. Shifting the decimal point in the string avoids precision loss."""
    integer_part = regexp_extract(file_name, _SIZE_TAG_PATTERN, 1)
    fractional_part = rpad(regexp_extract(file_name, _SIZE_TAG_PATTERN, 2), 6, "0")
    limit_bytes = coalesce(
        concat(integer_part, fractional_part).try_cast("bigint"), lit(_MAX_BIGINT)
    )
    return when(integer_part == "", DEFAULT_BATCH_MB * 1_000_000).otherwise(limit_bytes)


def row_digest(*columns: str) -> Column:
    """Hash the columns with SHA-256. Length prefixes disambiguate column boundaries and nulls."""
    parts = ", ".join(
        f"coalesce(octet_length(string({name})), -1), {name}" for name in columns
    )
    return expr(f"unhex(sha2(concat_ws(':', {parts}), 256))")


def with_json_object(
    df: DataFrame, input_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` as ``struct<fields>``; null unless it is exactly one strict JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing text, the input is parsed as the first
    element of an array whose second element must match the input's own checksum, which trailing text cannot forge.
    """
    checksum = xxhash64(input_col).cast("string")
    wrapped = concat(lit("["), col(input_col), lit(',{"_seal":"'), checksum, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    # A generator is evaluated once per row; the optimizer would inline a plain column into every downstream filter.
    parsed_df = df.withColumn(output_col, explode(array(parsed)))
    return parsed_df.withColumn(
        output_col, when(get(output_col, 1)["_seal"] == checksum, get(output_col, 0))
    )
