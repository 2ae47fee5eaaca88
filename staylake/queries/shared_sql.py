"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_SQL`` statements."""

from __future__ import annotations

from staylake.functions.casts import MISSING_TOKENS
from staylake.schemas import LISTING_COLUMNS


def number(expr: str) -> str:
    """Build SQL that casts a string to a finite double, or null if it is invalid."""
    matches_format = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    double_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN {matches_format} AND isfinite({double_expr}) THEN {double_expr} END)"


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses an integer, truncating toward zero; null if invalid or out of range."""
    decimal_expr = f"try_cast(trim({expr}) AS DECIMAL(38, 18))"
    return f"(CASE WHEN {number(expr)} IS NOT NULL THEN try_cast(trunc({decimal_expr}) AS {sql_type}) END)"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def is_date(expr: str) -> str:
    """Build a SQL predicate for a valid date in strict yyyy-MM-dd format, year 1 or later."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"({matches_format} AND {expr} >= '0001' AND try_cast({expr} AS DATE) IS NOT NULL)"


def is_invalid_number(expr: str) -> str:
    """Build a SQL predicate for a non-null value that can't be parsed as a finite number."""
    return f"({expr} IS NOT NULL AND {number(expr)} IS NULL)"


HOST_COUNT = "calculated_host_listings_count"
LOCATION_FIELDS = "neighbourhood, latitude, longitude, city"
REVIEW_FIELDS = "number_of_reviews, number_of_reviews_ltm, reviews_per_month"
NEWEST_FIRST = "exported_at DESC NULLS LAST, src_order DESC"

DOCUMENT_FIELDS = f"""id, name, price, minimum_nights, room_type, availability_365, host_name,
    {HOST_COUNT}, {LOCATION_FIELDS}, number_of_reviews, last_review, reviews_per_month,
    number_of_reviews_ltm"""

WIDE_FACT_FIELDS = f"""accommodation_id, host_id, name, room_type, price, minimum_nights,
    availability_365, location_id, review_id, host_name, {HOST_COUNT}, {LOCATION_FIELDS},
    {REVIEW_FIELDS}"""

VALID_FOR_DOCUMENTS = f"""(id IS NOT NULL AND minimum_nights IS NOT NULL
    AND availability_365 IS NOT NULL AND {HOST_COUNT} IS NOT NULL
    AND number_of_reviews IS NOT NULL)"""

VALID_FOR_STAR = f"({VALID_FOR_DOCUMENTS} AND host_id IS NOT NULL AND number_of_reviews_ltm IS NOT NULL)"

# docs: the flattened document collection, with NaN replaced by null.
DOCS = f"""docs AS (
    SELECT doc_no, id, name, {nan_to_null("price")} AS price, minimum_nights, room_type, availability_365,
           host.host_name, host.{HOST_COUNT}, location.neighbourhood,
           {nan_to_null("location.latitude")} AS latitude, {nan_to_null("location.longitude")} AS longitude,
           location.city, review.number_of_reviews, review.last_review,
           {nan_to_null("review.reviews_per_month")} AS reviews_per_month, review.number_of_reviews_ltm
    FROM listing_docs)"""

# facts: the fact table, with NaN replaced by null.
FACTS = f"facts AS (SELECT * REPLACE ({nan_to_null('price')} AS price) FROM fact_accommodation)"

_FILLED_TEXT = ", ".join(
    f"coalesce({name}, 'nan') AS {name}"
    for name in ("name", "room_type", "host_name", "neighbourhood", "city")
)

# cleaned: listing_rows after applying the cleaning rules shared by both models.
CLEANED = f"""cleaned AS (
    SELECT * REPLACE (
        {_FILLED_TEXT}, {number("price")} AS price, coalesce(last_review, '') AS last_review,
        {nan_to_null("latitude")} AS latitude, {nan_to_null("longitude")} AS longitude,
        coalesce({nan_to_null("reviews_per_month")}, 0) AS reviews_per_month)
    FROM listing_rows)"""

_CSV_TOKEN_PATTERN = r'("([^"]|"")*"|(?:[^",\n][^,\n]*?)??)(,|\r?\n)'
_PIVOT = ", ".join(
    f"max(cell) FILTER (heading = '{name}') AS {name}" for name in LISTING_COLUMNS
)

# sound: the well-formed CSV files and their record counts. raw: their records, as string columns.
RAW = rf"""tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(ended, '{_CSV_TOKEN_PATTERN}') AS found
          FROM (SELECT file_id, content || chr(13) || chr(10) AS ended FROM listing_files)
          WHERE regexp_full_match(ended, '({_CSV_TOKEN_PATTERN})*'))
), starts AS (
    SELECT *, NOT lag(token, 1, '') OVER (PARTITION BY file_id ORDER BY place) LIKE '%,' AS opens
    FROM tokens
), lines AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           (sum(opens::INT) OVER (PARTITION BY file_id ORDER BY place) - 1)::BIGINT AS record_no
    FROM starts WHERE NOT (opens AND regexp_full_match(token, '\r?\n'))
), cells AS MATERIALIZED (
    SELECT file_id, record_no,
           row_number() OVER (PARTITION BY file_id, record_no ORDER BY place) AS cell_no,
           CASE WHEN written LIKE '"%' THEN replace(written[2:-2], '""', '"') ELSE written END
               AS text
    FROM lines
), headings AS (
    SELECT file_id, cell_no, CASE text WHEN 'accommodation_id' THEN 'id' ELSE text END AS heading
    FROM cells WHERE record_no = 0 AND heading IN {LISTING_COLUMNS}
), sound AS MATERIALIZED (
    SELECT file_id, max(record_no) AS n_records
    FROM (SELECT file_id, record_no, count(*) AS width FROM cells GROUP BY ALL)
    WHERE file_id IN (SELECT file_id FROM headings GROUP BY ALL
                      HAVING count(*) = 17 AND count(DISTINCT heading) = 17)
    GROUP BY ALL HAVING min(width) = max(width)
), raw AS MATERIALIZED (
    SELECT file_id, record_no, {_PIVOT}
    FROM (SELECT *, CASE WHEN text NOT IN {MISSING_TOKENS} THEN text END AS cell FROM cells)
    JOIN headings USING (file_id, cell_no) JOIN sound USING (file_id)
    WHERE record_no > 0 GROUP BY file_id, record_no)"""

_INTEGER_CASTS = ", ".join(
    f"{try_cast_integer(name)} AS {name}"
    for name in (
        "id",
        "host_id",
        "minimum_nights",
        "availability_365",
        HOST_COUNT,
        "number_of_reviews",
    )
)

# parsed: cleaned records from well-formed files, with a validation failure flag for each model.
PARSED = f"""{RAW}, checked AS (
    SELECT *, coalesce(id, 'nan') AS accommodation_id,
           {try_cast_integer("minimum_nights")} IS NULL OR {try_cast_integer("availability_365")} IS NULL
           OR {try_cast_integer(HOST_COUNT)} IS NULL OR {try_cast_integer("number_of_reviews")} IS NULL
           OR (number_of_reviews_ltm IS NOT NULL AND {try_cast_integer("number_of_reviews_ltm")} IS NULL)
           OR {is_invalid_number("latitude")} OR {is_invalid_number("longitude")}
           OR {is_invalid_number("reviews_per_month")} AS bad,
           bad OR {try_cast_integer("id")} IS NULL AS bad_document,
           bad OR number_of_reviews_ltm IS NULL OR {try_cast_integer("host_id", "INT")} IS NULL AS bad_fact
    FROM raw
), parsed AS MATERIALIZED (
    SELECT * REPLACE (
        {_FILLED_TEXT}, {_INTEGER_CASTS}, {number("price")} AS price,
        {number("latitude")} AS latitude, {number("longitude")} AS longitude,
        coalesce(last_review, '') AS last_review,
        coalesce({number("reviews_per_month")}, 0) AS reviews_per_month,
        coalesce({try_cast_integer("number_of_reviews_ltm")}, 0) AS number_of_reviews_ltm),
        row_number() OVER (ORDER BY file_id, record_no) AS src_order
    FROM checked)"""

# new_documents: records from files that contain no invalid documents. Requires PARSED.
NEW_DOCUMENTS = """new_documents AS (
    SELECT * FROM parsed QUALIFY NOT bool_or(bad_document) OVER (PARTITION BY file_id))"""


def accepted_for_star(stored: bool) -> str:
    """Build CTEs for records of valid files (claims) and those without id conflicts (accepted)."""
    return f"""claims AS (
        SELECT *, accommodation_id IN (SELECT accommodation_id FROM fact_accommodation
                                       WHERE {stored})
               OR src_order > min(src_order) OVER (PARTITION BY accommodation_id) AS taken
        FROM (SELECT * FROM parsed QUALIFY NOT bool_or(bad_fact) OVER (PARTITION BY file_id))
    ), accepted AS (SELECT * FROM claims QUALIFY NOT bool_or(taken) OVER (PARTITION BY file_id))"""


def new_dimension(source: str, columns: str, key: str, table: str, stored: bool) -> str:
    """Build SQL that assigns surrogate keys to distinct values in order of first appearance.

    If ``stored`` is true, numbering continues after the highest key in ``table``.
    """
    return f"""
        SELECT row_number() OVER (ORDER BY min(src_order))
               + (SELECT coalesce(max({key}), 0) FROM {table} WHERE {stored}) AS {key}, {columns}
        FROM {source} GROUP BY {columns}"""


def new_star(stored: bool) -> str:
    """Build CTEs for the rows that loading ``accepted`` adds to a stored or empty star schema."""
    return f"""old_hosts AS (SELECT * FROM dim_host WHERE {stored}
    ), new_hosts AS (
        SELECT host_id, host_name, {HOST_COUNT} FROM accepted ANTI JOIN old_hosts USING (host_id)
        QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY src_order) = 1
    ), new_locations AS ({new_dimension("accepted", LOCATION_FIELDS, "location_id", "dim_location", stored)}
    ), new_reviews AS (
        {new_dimension("accepted", REVIEW_FIELDS, "review_id", "dim_reviews", stored)}
    ), new_facts AS (
        SELECT src_order, {WIDE_FACT_FIELDS}
        FROM (SELECT * EXCLUDE (host_name, {HOST_COUNT}) REPLACE (coalesce(price, 0) AS price)
              FROM accepted)
        JOIN (FROM old_hosts UNION ALL FROM new_hosts) USING (host_id)
        JOIN new_locations USING ({LOCATION_FIELDS}) JOIN new_reviews USING ({REVIEW_FIELDS}))"""


# grouped: each node labelled with the lowest node in its connected component.
# Requires nodes(node) and links(a, b), with every edge listed in both directions.
CONNECTED_COMPONENTS = """grouped(node, lowest) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT links.b, min(changed.lowest)
    FROM grouped changed JOIN links ON links.a = changed.node
    JOIN recurring.grouped known ON known.node = links.b AND changed.lowest < known.lowest
    GROUP BY links.b)"""
