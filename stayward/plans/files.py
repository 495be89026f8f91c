"""CSV ingestion queries: header validation, schema inference, loading and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayward.jobs import load
from stayward.jobs.score import score_files
from stayward.plans.inputs import LIVE_MODEL_SQL, scored_sql
from stayward.roles import BANK, BANK_CSV_HEADERS
from stayward.session import new_run_path
from stayward.sources.csv_inference import infer_column_types
from stayward.sources.csv_lines import MISSING_MARKERS
from stayward.sources.csv_records import BANK_CSV, check_files
from stayward.sources.tables import read_table, table_path


def _parse_csv_sql(table: str) -> str:
    """Build the CTEs ``files`` (with header columns in ``names``) and ``records`` (well-formed data lines)."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    return f"""
    split AS (
        SELECT file_name, line_no, line, CASE WHEN line <> '' AND regexp_full_match(line || ',', '(?:(?:{field_pattern}),)+')
               THEN list_transform(regexp_extract_all(line || ',', '({field_pattern}),', 1),
                                   lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END AS fields
        FROM (SELECT *, if(line_no = 0 AND unicode(line_text) = 65279, line_text[2:], line_text) AS line FROM {table})),
    files AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 0), []) AS names,
               count(*) FILTER (line_no > 0 AND line <> '') AS n_lines
        FROM split GROUP BY file_name),
    records AS (
        SELECT file_name, line_no, names, list_transform(fields, lambda f: if(f IN {MISSING_MARKERS}, NULL, f)) AS cells
        FROM split JOIN files USING (file_name) WHERE line_no > 0 AND len(fields) <= len(names))"""


def _parse_number_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
                     AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def _typed_records_sql(table: str, labelled: bool) -> str:
    raw_exprs = {
        name: f"cells[list_position(names, '{header}')]"
        for name, header in BANK_CSV_HEADERS.items()
    }
    typed_exprs = raw_exprs | {
        name: _parse_number_sql(raw_exprs[name]) for name in (*BANK.numeric, BANK.label)
    }
    for name in BANK_CSV.whole_numbers:
        typed_exprs[name] = (
            f"if(regexp_full_match({raw_exprs[name]}, '[0-9]+'), TRY_CAST({raw_exprs[name]} AS BIGINT), NULL)"
        )
    return f"""(
        WITH {_parse_csv_sql(table)}
        SELECT file_name, line_no, {", ".join(f"{expr} AS {name}" for name, expr in typed_exprs.items())}
        FROM records WHERE list_has_all(names, {BANK_CSV.required(labelled)})
        AND {" AND ".join(f"({raw_exprs[name]} IS NULL OR {name} IS NOT NULL)" for name in BANK.numeric)})"""


def validated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each training and scoring file, reporting missing and found columns."""
    training_df, scoring_df = (
        check_files(
            read_table(spark, data_dir, name), BANK_CSV.required(labelled)
        ).select(lit(name).alias("source_table"), "*")
        for name, labelled in (("training_csv", True), ("scoring_csv", False))
    )
    return training_df.unionByName(scoring_df)


VALIDATED_SCAN_SQL = " UNION ALL ".join(
    f"""(
    WITH {_parse_csv_sql(table)}
    SELECT '{table}' AS source_table, file_name, len(absent) = 0 AS accepted,
           coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns,
           coalesce(array_to_string(list_sort(list_distinct(names)), ','), '') AS found_columns, n_lines
    FROM (SELECT *, list_filter({BANK_CSV.required(labelled)}, lambda n: NOT list_contains(names, n)) AS absent
          FROM files))"""
    for table, labelled in (("training_csv", True), ("scoring_csv", False))
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the accepted training files with an inferred schema. Malformed lines are reported."""
    return load.scan_files(
        spark, table_path(data_dir, "training_csv"), new_run_path(spark, "scan")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each training file from all values, without sampling."""
    return infer_column_types(read_table(spark, data_dir, "training_csv"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_parse_csv_sql("training_csv")},
heads AS (SELECT file_name, unnest(range(len(names)))::INT AS column_no, unnest(names) AS column_name FROM files),
cells AS (
    SELECT heads.*, line_no, cells[column_no + 1] AS cell, {_parse_number_sql("cell")} AS x
    FROM heads LEFT JOIN records USING (file_name)),
counts AS (
    SELECT file_name, column_no, column_name, count(line_no) - count(cell) AS n_missing,
           count(x) FILTER (NOT regexp_matches(cell, '[.eE]')) AS n_integer,
           count(x) FILTER (regexp_matches(cell, '[.eE]')) AS n_decimal, count(cell) - count(x) AS n_text
    FROM cells GROUP BY ALL)
SELECT file_name, column_no, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double' WHEN n_integer > 0 THEN 'integer'
            ELSE 'empty' END AS inferred_type, n_missing, n_integer, n_decimal, n_text
FROM counts"""


def load_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training files into one typed table, quarantining invalid files and lines."""
    return load.load_training_files(
        spark, table_path(data_dir, "training_csv"), new_run_path(spark, "load")
    )


TRAINING_RECORDS_SQL = f"""
SELECT * REPLACE (exited::INT AS exited) FROM {_typed_records_sql("training_csv", True)} WHERE exited IN (0, 1)"""


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input files with the live model, export the results to CSV, and return each record's scores."""
    model_path = table_path(data_dir, "saved_models")
    input_path = table_path(data_dir, "scoring_csv")
    scored_df = score_files(spark, model_path, input_path, new_run_path(spark, "score"))
    return scored_df.select(
        "file_name", "line_no", "customer_id", "churn_proba", "churn_pred"
    )


SCORED_RECORDS_SQL = f"""
SELECT file_name, line_no, customer_id, churn_proba, churn_pred
FROM {scored_sql(_typed_records_sql("scoring_csv", False), LIVE_MODEL_SQL)}"""
