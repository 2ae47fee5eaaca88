"""Read, validate and load exports into the document collection and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.nesting import flatten
from staylake.plans import document_load, reports, star_load, validation
from staylake.queries.shared_sql import (
    CLEANED,
    DOCUMENT_FIELDS,
    VALID_FOR_DOCUMENTS,
    VALID_FOR_STAR,
    HOST_COUNT,
    NEW_DOCUMENTS,
    PARSED,
    RAW,
    WIDE_FACT_FIELDS,
    accepted_for_star,
    try_cast_integer,
    new_star,
    number,
    nan_to_null,
)
from staylake.schemas import DOCUMENT, LISTING_TYPES, LONG, SUB_DOCUMENTS, TEXT
from staylake.scratch import new_scratch_folder
from staylake.sources.catalog import (
    read_table,
    create_scratch_collection,
    create_scratch_star,
)
from staylake.sources.csv_exports import write_staging


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the CSV exports as one table of strings, with each record's position in its file."""
    exports = read_table(spark, data_dir, "listing_files")
    return write_staging(exports, new_scratch_folder(spark, "staging")).records


SCAN_CSV_SQL = f"WITH {RAW} SELECT * FROM raw"


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against both models and report the record that causes a rejection."""
    exports = read_table(spark, data_dir, "listing_files")
    return validation.dry_run(
        exports, read_table(spark, data_dir, "fact_accommodation")
    )


VALIDATE_EXPORT_FILES_SQL = f"""
WITH {PARSED}, {accepted_for_star(stored=True)}, firsts AS (
    SELECT file_id, min(record_no) FILTER (bad_document) AS bad_document,
           min(record_no) FILTER (bad_fact) AS bad_fact
    FROM parsed GROUP BY file_id
), repeats AS (SELECT file_id, min(record_no) AS taken FROM claims WHERE taken GROUP BY file_id)
SELECT file_id, n_records,
       CASE WHEN n_records IS NULL THEN 'malformed' WHEN bad_document IS NOT NULL THEN 'bad_value'
            ELSE 'ok' END AS doc_verdict,
       bad_document AS doc_record_no,
       CASE WHEN n_records IS NULL THEN 'malformed' WHEN bad_fact IS NOT NULL THEN 'bad_value'
            WHEN taken IS NOT NULL THEN 'duplicate_id' ELSE 'ok' END AS star_verdict,
       coalesce(bad_fact, taken) AS star_record_no
FROM listing_files LEFT JOIN sound USING (file_id) LEFT JOIN firsts USING (file_id)
LEFT JOIN repeats USING (file_id)"""


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, non-numeric, truncated and overflowing raw values in each column."""
    return validation.audit_casts(read_table(spark, data_dir, "listing_files"))


CAST_AUDIT_SQL = f"WITH {RAW} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_cells,
           count(*) FILTER ({name} IS NULL) AS n_missing,
           count({name}) FILTER ({dtype != TEXT} AND {number(name)} IS NULL) AS n_not_number,
           count(*) FILTER ({dtype == LONG} AND {number(name)} IS NOT NULL
                            AND try_cast(trim({name}) AS DECIMAL(38, 18)) % 1 <> 0) AS n_truncated,
           count(*) FILTER ({dtype == LONG} AND {number(name)} IS NOT NULL AND
               {try_cast_integer(name, "INT" if name == "host_id" else "BIGINT")} IS NULL) AS n_overflow
    FROM raw""" for name, dtype in LISTING_TYPES.items())


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the collection and return the appended documents."""
    exports = read_table(spark, data_dir, "listing_files")
    result = document_load.load_documents(exports, create_scratch_collection(spark))
    return flatten(result.documents.select("file_id", "record_no", *DOCUMENT.names))


LOAD_DOCUMENTS_SQL = f"""
WITH {PARSED}, {NEW_DOCUMENTS} SELECT file_id, record_no, {DOCUMENT_FIELDS} FROM new_documents"""


def load_documents_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load halfway, resume it, rerun it to show idempotency and return file statuses."""
    exports = read_table(spark, data_dir, "listing_files")
    store = create_scratch_collection(spark)
    batch_size = max(exports.count() // 2, 1)
    next(document_load.commit_pending_files(exports, store, batch_size), None)
    document_load.load_documents_once(exports, store)
    document_load.load_documents_once(exports, store)
    return document_load.get_file_statuses(store)


LOAD_DOCUMENTS_RESUME_SQL = f"""
WITH {PARSED}, statuses AS (
    SELECT file_id, n_records,
           CASE WHEN content IS NOT NULL AND file_id > min(file_id) OVER (PARTITION BY content)
                THEN 'repeat'
                WHEN n_records IS NULL OR file_id IN (SELECT file_id FROM parsed WHERE bad_document)
                THEN 'refused' ELSE 'loaded' END AS status
    FROM listing_files LEFT JOIN sound USING (file_id))
SELECT file_id, status, CASE status WHEN 'loaded' THEN n_records ELSE 0 END AS n_documents
FROM statuses"""


def load_documents_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``listing_rows`` as documents, quarantining invalid records with a rejection reason."""
    records = read_table(spark, data_dir, "listing_rows")
    result = document_load.load_records(records, create_scratch_collection(spark))
    rejected = result.refused.selectExpr("src_order", "reason AS reject_reason")
    loaded = flatten(result.documents.select("src_order", *DOCUMENT.names))
    return rejected.unionByName(loaded, allowMissingColumns=True)


LOAD_DOCUMENTS_QUARANTINE_SQL = f"""
WITH {CLEANED}
SELECT src_order,
       CASE WHEN id IS NULL THEN 'id' WHEN minimum_nights IS NULL THEN 'minimum_nights'
            WHEN availability_365 IS NULL THEN 'availability_365'
            WHEN {HOST_COUNT} IS NULL THEN '{HOST_COUNT}'
            ELSE 'number_of_reviews' END AS reject_reason
FROM cleaned WHERE NOT {VALID_FOR_DOCUMENTS}
UNION ALL BY NAME
SELECT src_order, {DOCUMENT_FIELDS}
FROM (SELECT * REPLACE (coalesce(number_of_reviews_ltm, 0) AS number_of_reviews_ltm) FROM cleaned)
WHERE {VALID_FOR_DOCUMENTS}"""


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a collection from its JSON Lines dump, quarantining corrupt lines."""
    lines = read_table(spark, data_dir, "doc_dump")
    result = document_load.restore_dump(lines, create_scratch_collection(spark))
    loaded = flatten(
        result.documents.selectExpr("line_no", "'ok' AS status", *DOCUMENT.names)
    )
    corrupt = result.refused.selectExpr("line_no", "'corrupt' AS status")
    return loaded.unionByName(corrupt, allowMissingColumns=True)


def _json_field_sql(name: str) -> str:
    parent = "".join(
        f"{group}." for group, fields in SUB_DOCUMENTS.items() if name in fields
    )
    json_type = f"json_type(document, '$.{parent}{name}')"
    text = f"(document ->> '$.{parent}{name}')"
    if LISTING_TYPES[name] == TEXT:
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {name}"
    is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if LISTING_TYPES[name] != LONG:
        return (
            f"CASE WHEN {is_number} THEN {nan_to_null(f'{text}::DOUBLE')} END AS {name}"
        )
    # Extract the number from the raw line, because the JSON functions parse 3.0 as a double.
    raw_number = f"""regexp_extract(document, '"{name}" *: *([-+.eE0-9]+)', 1)"""
    is_integer = f"try_cast({raw_number} AS DECIMAL(38, 18)) % 1 = 0"
    return f"CASE WHEN {is_number} AND {is_integer} THEN {try_cast_integer(raw_number)} END AS {name}"


SCAN_DOCUMENTS_SQL = f"""
SELECT line_no, CASE WHEN document IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
       {", ".join(_json_field_sql(name.strip()) for name in DOCUMENT_FIELDS.split(","))}
FROM (SELECT line_no, CASE WHEN json_valid(body) AND trim(body) LIKE '{{%' THEN body END AS document
      FROM doc_dump)"""


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the star schema and return the new facts with their dimensions."""
    store = create_scratch_star(spark, copy_of=data_dir)
    batch = star_load.load_star(read_table(spark, data_dir, "listing_files"), store)
    return star_load.read_batch_star(store, batch).joined().drop("src_order")


LOAD_STAR_SQL = f"""
WITH {PARSED}, {accepted_for_star(stored=True)}, {new_star(stored=True)}
SELECT {WIDE_FACT_FIELDS} FROM new_facts"""


def load_star_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before writing facts, resume and rerun it, and return the inserted rows."""
    exports = read_table(spark, data_dir, "listing_files")
    store = create_scratch_star(spark, data_dir)
    star_load.write_dimensions(store, star_load.accept_exports(exports, store))
    star_load.load_star(exports, store)
    star_load.load_star(exports, store)
    return star_load.get_inserted_rows(store)


LOAD_STAR_RESUME_SQL = f"""
WITH {PARSED}, {accepted_for_star(stored=True)}, {new_star(stored=True)}
SELECT 'fact_accommodation' AS table_name, accommodation_id AS row_key, 1::BIGINT AS n_facts
FROM new_facts
UNION ALL SELECT 'dim_host', host_id::VARCHAR, count(accommodation_id)
FROM new_hosts LEFT JOIN new_facts USING (host_id) GROUP BY host_id
UNION ALL SELECT 'dim_location', location_id::VARCHAR, count(accommodation_id)
FROM new_locations LEFT JOIN new_facts USING (location_id) GROUP BY location_id
UNION ALL SELECT 'dim_reviews', review_id::VARCHAR, count(accommodation_id)
FROM new_reviews LEFT JOIN new_facts USING (review_id) GROUP BY review_id"""


def load_star_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``listing_rows`` into the star schema, quarantining invalid and duplicate records."""
    store = create_scratch_star(spark, copy_of=data_dir)
    batch = star_load.load_records(read_table(spark, data_dir, "listing_rows"), store)
    return star_load.get_record_outcomes(store, batch)


LOAD_STAR_QUARANTINE_SQL = f"""
WITH {CLEANED}, screened AS (
    SELECT *, id::VARCHAR AS accommodation_id,
           CASE WHEN NOT {VALID_FOR_STAR} THEN 'missing_value'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                WHEN id::VARCHAR IN (SELECT accommodation_id FROM fact_accommodation)
                THEN 'already_stored' END AS fault
    FROM cleaned
), statuses AS (
    SELECT *, coalesce(fault, CASE WHEN src_order > min(src_order) OVER (PARTITION BY id, fault)
                                   THEN 'repeated_id' ELSE 'loaded' END) AS status
    FROM screened
), accepted AS (SELECT * FROM statuses WHERE status = 'loaded'), {new_star(stored=True)}
SELECT src_order, status, accommodation_id, host_id, host_name, {HOST_COUNT}, price, location_id,
       review_id
FROM (SELECT src_order, status FROM statuses) LEFT JOIN new_facts USING (src_order)"""


def compare_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same exports into both models and compare their results for the five questions."""
    exports = read_table(spark, data_dir, "listing_files")
    return reports.load_and_compare(
        exports, create_scratch_collection(spark), create_scratch_star(spark)
    )


def _model_metrics_sql(
    listings: str, reviews: str, hosts: str, listing_count_sql: str
) -> str:
    return f"""
        SELECT 'a' AS question, neighbourhood AS label, minimum_nights, count(*) AS amount
        FROM {listings} WHERE price > 300 GROUP BY neighbourhood, minimum_nights
        UNION ALL SELECT 'b', room_type, NULL, count(*) FROM {listings} GROUP BY room_type
        UNION ALL SELECT 'c', 'high', NULL, max(number_of_reviews) FROM {reviews}
        HAVING count(*) > 0
        UNION ALL SELECT 'c', 'low', NULL, min(number_of_reviews) FROM {reviews} HAVING count(*) > 0
        UNION ALL SELECT 'd', 'available', NULL, count(*) FROM {listings}
                  WHERE availability_365 > 0 HAVING count(*) > 0
        UNION ALL SELECT 'e', host_name, NULL, sum({listing_count_sql})::BIGINT FROM {hosts}
                  GROUP BY host_name"""


COMPARE_MODEL_ANSWERS_SQL = f"""
WITH {PARSED}, {NEW_DOCUMENTS}, {accepted_for_star(stored=False)}, {new_star(stored=False)},
d AS ({_model_metrics_sql("new_documents", "new_documents", "new_documents", "1")}),
s AS ({_model_metrics_sql("new_facts", "new_reviews", "new_hosts", HOST_COUNT)})
SELECT coalesce(d.question, s.question) AS question, coalesce(d.label, s.label) AS label,
       coalesce(d.minimum_nights, s.minimum_nights) AS minimum_nights,
       d.amount AS doc_value, s.amount AS star_value, coalesce(d.amount = s.amount, false) AS agree
FROM d FULL JOIN s ON d.question = s.question AND d.label = s.label
                   AND d.minimum_nights IS NOT DISTINCT FROM s.minimum_nights"""
