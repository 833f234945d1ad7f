"""DuckDB reference queries for the expected output of the ``storage`` jobs."""

from hearthmap.plans.shared_sql import GAZETTEER_FIELDS, IS_USABLE_POSTCODE, SALE_FIELDS
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT

# Each field's rule is a (predicate, cast expression) pair, with ``@`` as the placeholder for its raw text.
# Unlisted fields are limited to 255 bytes.
_UNSIGNED_CHECK = (
    "regexp_full_match(@, '[0-9]+') AND try_cast(@ AS DOUBLE) <= 4294967295"
)
_DEGREES_CHECK = r"regexp_full_match(@, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(@ AS DECIMAL(38, 8))) < "
_MAX_FIELD_LENGTHS = {
    "postcode": 8,
    "property_type": 1,
    "new_build_flag": 1,
    "tenure_type": 1,
    "ppd_category_type": 2,
    "record_status": 2,
    "postcode_fixed_width_seven": 7,
    "postcode_fixed_width_eight": 8,
    "postcode_area": 2,
    "postcode_district": 4,
    "postcode_sector": 6,
    "outcode": 4,
    "incode": 3,
}
_VALIDATION_RULES = {
    **{
        name: (f"length(@) <= {limit}", "@")
        for name, limit in _MAX_FIELD_LENGTHS.items()
    },
    **dict.fromkeys(
        ["price", "easting", "northing"], (_UNSIGNED_CHECK, "try_cast(@ AS BIGINT)")
    ),
    "date_of_transfer": (
        r"regexp_full_match(@, '\d{4}-\d\d-\d\d( .*)?') AND try_cast(left(@, 10) AS DATE) >= DATE '0001-01-01'",
        "try_cast(left(@, 10) AS DATE)",
    ),
    "status": ("@ IN ('live', 'terminated')", "@"),
    "usertype": ("@ IN ('small', 'large')", "@"),
    "country": (
        "@ IN ('England', 'Wales', 'Scotland', 'Northern Ireland', 'Channel Islands', 'Isle of Man')",
        "@",
    ),
    "positional_quality_indicator": (
        "regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS INTEGER) IS NOT NULL",
        "try_cast(@ AS INTEGER)",
    ),
    "lattitude": (_DEGREES_CHECK + "1000", "try_cast(@ AS DECIMAL(11, 8))"),
    "longitude": (_DEGREES_CHECK + "100", "try_cast(@ AS DECIMAL(10, 8))"),
}


def _checked(table: str, fields_expr: str, field_names: list[str]) -> str:
    typed_columns, error_exprs = [], []
    for position, name in enumerate(field_names, 1):
        text = f"rtrim(fields[{position}], ' ')"
        is_valid, typed_value = (
            template.replace("@", text)
            for template in _VALIDATION_RULES.get(name, ("strlen(@) <= 255", "@"))
        )
        null_rule = (
            rf"OR {text} IN ('', '\N')"
            if name in ("easting", "northing")
            else rf"AND {text} <> '\N'"
        )
        typed_columns.append(f"{typed_value} AS {name}")
        error_exprs.append(f"if(({is_valid}) {null_rule}, NULL, '{name}')")
    return f"""(
    SELECT *, {", ".join(typed_columns)},
        list_filter([{", ".join(error_exprs)}], lambda fault: fault IS NOT NULL) AS broken,
        if(len(fields) = {len(field_names)}, broken, NULL) AS faults,
        if(faults IS NULL, 'shape', faults[1]) AS problem
    FROM (SELECT *, {fields_expr} AS fields FROM {table}))"""


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_QUOTED_FIELDS = f"""if(regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})*'), list_transform(
    regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
    lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)), NULL)"""

CHECKED_SALE_LINES = _checked("pp_lines", _QUOTED_FIELDS, SALES_FORMAT.names)
CHECKED_POSTCODE_LINES = _checked(
    "postcode_lines", "string_split(line_text, ',')", GAZETTEER_FORMAT.names
)

VALIDATE_SALE_LINES = f"""
SELECT line_id, file_name, problem, len(faults)::INTEGER AS bad_fields FROM {CHECKED_SALE_LINES}"""

VALIDATE_POSTCODE_LINES = f"SELECT line_id, problem, len(faults)::INTEGER AS bad_fields FROM {CHECKED_POSTCODE_LINES}"

VALIDATE_SCHEMA = f"""
SELECT table_name, field, count(*) AS checked_rows, count(*) FILTER (list_contains(faults, field)) AS bad_rows
FROM (
    SELECT 'pp_lines' AS table_name, faults, unnest({SALES_FORMAT.names}) AS field FROM {CHECKED_SALE_LINES}
    UNION ALL SELECT 'postcode_lines', faults, unnest({GAZETTEER_FORMAT.names}) FROM {CHECKED_POSTCODE_LINES})
WHERE faults IS NOT NULL GROUP BY ALL"""

TYPED_TABLE_SINK = f"SELECT db_id, {SALE_FIELDS} FROM pp_data"

ASSIGN_ROW_IDS = """
SELECT db_id, date_of_transfer, row_number() OVER (ORDER BY date_of_transfer, db_id) AS row_id FROM pp_data"""

WRITE_QUERY_LAYOUT = """
SELECT "lookup", db_id, postcode, date_of_transfer, property_type, price
FROM pp_data, (VALUES ('postcode'), ('date'), ('type')) lookups("lookup")
WHERE CASE "lookup"
    WHEN 'postcode' THEN postcode = (SELECT postcode FROM pp_data ORDER BY db_id DESC LIMIT 1)
    WHEN 'date' THEN date_of_transfer BETWEEN DATE '2007-12-01' AND DATE '2008-02-29'
    ELSE property_type = 'D' END"""

CLEAN_POSTCODES = (
    f"SELECT db_id, {GAZETTEER_FIELDS} FROM postcode_data WHERE {IS_USABLE_POSTCODE}"
)

CLEAN_WITH_BACKUP = f"SELECT db_id, postcode, country, longitude, {IS_USABLE_POSTCODE} AS in_live FROM postcode_data"

# Excludes ``db_id`` because new rows may be assigned any unused ID.
MERGED_SALES = f"""
WITH deciding AS (
    SELECT * FROM pp_changes WHERE record_status IN ('A', 'C', 'D')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_unique_identifier ORDER BY published_at DESC, change_id DESC))
SELECT 'kept' AS origin, {SALE_FIELDS} FROM pp_data ANTI JOIN deciding USING (transaction_unique_identifier)
UNION ALL
SELECT if(transaction_unique_identifier IN (SELECT transaction_unique_identifier FROM pp_data), 'updated', 'inserted'),
    {SALE_FIELDS}
FROM deciding WHERE record_status <> 'D'"""

MERGE_GAZETTEER_RELEASE = f"""
WITH fresh AS (
    SELECT {GAZETTEER_FIELDS} FROM {CHECKED_POSTCODE_LINES} WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY postcode)),
kept AS (SELECT {GAZETTEER_FIELDS} FROM postcode_data QUALIFY db_id = max(db_id) OVER (PARTITION BY postcode))
SELECT postcode,
    CASE WHEN k.status IS NULL THEN 'new' WHEN k.status <> f.status THEN 'status_changed'
        WHEN k.lattitude <> f.lattitude OR k.longitude <> f.longitude THEN 'moved' ELSE 'same' END AS outcome,
    f.status, k.status AS old_status, f.country, f.easting, f.northing, f.lattitude, f.longitude
FROM fresh f LEFT JOIN kept k USING (postcode)
UNION ALL
SELECT postcode, 'not_listed', status, status, country, easting, northing, lattitude, longitude
FROM kept ANTI JOIN fresh USING (postcode)"""
