"""Shared DuckDB SQL fragments for words, baskets, readings and time slots.

The SQL serves as an independent correctness check, so it favours simplicity over performance.
"""


def tokenize_sql(expr: str) -> str:
    """Return SQL that tokenizes a string expression into a list of lowercase words.

    DuckDB lowercases each character independently, so two Unicode special cases are handled
    explicitly: the dotted capital I and the word-final capital sigma.
    """
    dotted_i_replaced = f"replace({expr}, 'İ', 'i' || chr(775))"
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    lowercased = rf"lower(regexp_replace({dotted_i_replaced}, '([{cased_letters}])Σ($|[^{cased_letters}])', '\1ς\2', 'g'))"
    tokens = rf"regexp_split_to_array({lowercased}, '[^\p{{L}}\p{{N}}_]+')"
    return f"list_filter({tokens}, lambda piece: regexp_matches(piece, '[a-z]'))"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {data_type}) END"


def parse_double_sql(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    return f"CASE WHEN {is_decimal} THEN try_cast({expr} AS DOUBLE) END"


def parse_slot_count_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?\.[0-9]+\s*') THEN 0
        ELSE try_cast(regexp_extract({expr}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INT) END"""


def parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def parse_tsv_sql(table: str, *header: str) -> str:
    """Return a subquery that splits TSV lines into fields ``f``, skipping empty and header lines."""
    return f"""(
        SELECT *, string_split(line, chr(9)) AS f FROM {table}
        WHERE line <> '' AND string_split(line, chr(9)) <> {list(header)})"""


REGISTER_RECORDS = parse_tsv_sql(
    "register_tsv_lines", "station", "used_slots", "free_slots", "timestamp"
)

STATION_RECORDS = parse_tsv_sql(
    "station_tsv_lines", "id", "name", "longitude", "latitude", "district"
)

REVIEW_CTES = """
keyed AS (SELECT * FROM reviews WHERE user_id <> '' AND product_id <> ''),
timed AS (
    SELECT *, make_timestamp(least(greatest(review_time, 0), 253402300799) * 1000000) AS written
    FROM reviews WHERE review_time BETWEEN 0 AND 253402300799)"""

READING_CTES = f"""
readings AS (
    SELECT station, ts, load_date,
           {parse_slot_count_sql("used_slots")} AS used, {parse_slot_count_sql("free_slots")} AS free,
           coalesce(free, 0) = 0 AS busy,
           strftime(ts, '%a') AS dayofweek, isodow(ts)::INT AS number_dayofweek,
           hour(ts)::VARCHAR AS hour
    FROM station_readings),
located AS (SELECT * FROM readings WHERE station IS NOT NULL AND ts IS NOT NULL),
usable AS (SELECT * FROM located WHERE used >= 0 AND free >= 0 AND (used > 0 OR free > 0))"""

CRITICALITY_AGGREGATES = """count(*) AS total_rows, count(*) FILTER (busy) AS busy_rows,
    count(*) FILTER (busy) / count(*) AS criticality"""
