"""Loading, decoding, cleaning and codebook reports of the survey."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.operators.labels import Codebook, sorted_distinct_values, with_labels
from stratiform.plans import study
from stratiform.plans.records import current_records
from stratiform.session import read_table
from stratiform.sources.results import save_table


def read_codebook(spark: SparkSession, data_dir: str, with_variable_labels: bool = True) -> Codebook:
    """Labels of the columns that the survey has; the label tables may describe others, too."""
    known = F.col("variable").isin([study.RECORD_KEY, *study.BOOKKEEPING, *study.ANSWERS])
    return Codebook.from_tables(read_table(spark, data_dir, "value_labels").where(known),
                                read_table(spark, data_dir, "var_labels").where(known) if with_variable_labels else None)


def decode_survey(current: DataFrame, codebook: Codebook, extra: Sequence[str] = ()) -> DataFrame:
    """Keep the key and the analysis answers, decode labelled answers, attach labels.

    Labelled answers become text (unlabelled codes become null) with their levels in code
    order; other answers become DOUBLE. `extra` columns are carried along unchanged.
    """
    cols = [with_labels(F.col(study.RECORD_KEY), study.RECORD_KEY, codebook.label_of(study.RECORD_KEY))]
    cols += [F.col(c) for c in extra]
    for c in study.ANALYSIS:
        if codebook.is_labelled(c):
            cols.append(with_labels(codebook.decode(c, c), c, codebook.label_of(c), codebook.levels(c),
                                    ordered=c in study.ORDERED))
        else:
            cols.append(with_labels(F.col(c).cast("double"), c, codebook.label_of(c)))
    return current.select(*cols)


def current_analysis_records(responses: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current records restricted to the key, the analysis answers and `extra`.

    The projection comes before the per-respondent choice, so the scan reads only these
    columns plus the two ordering columns.
    """
    cols = [study.RECORD_KEY, "edition", "received_at", *extra, *study.ANALYSIS]
    return current_records(responses.select(*dict.fromkeys(cols)))


def load_survey_from(responses: DataFrame, codebook: Codebook, extra: Sequence[str] = ()) -> DataFrame:
    return decode_survey(current_analysis_records(responses, extra), codebook, extra)


def load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current survey records with unused columns dropped, value labels decoded, labels attached;
    written as a table that keeps the labels and level orders."""
    return save_table(load_survey_from(read_table(spark, data_dir, "responses"), read_codebook(spark, data_dir)),
                      data_dir, "loaded_survey")


def complete_case_filter(codebook: Codebook, gender_values: list) -> F.Column:
    """True for rows whose answers all decode to a value: labelled codes must have a label,
    other answers must be present, and gender must be one of its named values.

    Evaluated on the stored codes, before decoding, so the filter stays a plain predicate
    on scan columns.
    """
    cond = F.col(study.RECORD_KEY).isNotNull()
    for c in study.ANALYSIS:
        if c == study.GENDER:
            cond = cond & F.col(c).isin(gender_values)
        elif codebook.is_labelled(c):
            cond = cond & codebook.has_label(c, c)
        else:
            cond = cond & F.col(c).isNotNull()
    return cond


def clean_current(current: DataFrame, codebook: Codebook, extra: Sequence[str] = (),
                  gender_values: list | None = None) -> DataFrame:
    """Name the gender levels, mark ordered factors, keep complete cases only.

    Gender's sorted distinct values (or `gender_values`, learned elsewhere) are named in
    order; any other number of distinct values is an error.
    """
    k = len(study.GENDER_LEVELS)
    values = gender_values if gender_values is not None else sorted_distinct_values(current, study.GENDER, k + 1)
    if len(values) != k:
        raise ValueError(f"{study.GENDER} has {len(values)} distinct values; expected {k}")
    complete = current.where(complete_case_filter(codebook, values))
    decoded = decode_survey(complete, codebook, extra)
    gender = None
    for v, name in zip(values, study.GENDER_LEVELS):
        test = F.col(study.GENDER) == F.lit(float(v))
        gender = F.when(test, F.lit(name)) if gender is None else gender.when(test, F.lit(name))
    cols = [with_labels(gender, c, codebook.label_of(c), study.GENDER_LEVELS) if c == study.GENDER else F.col(c)
            for c in decoded.columns]
    return decoded.select(*cols)


def gender_values(responses: DataFrame) -> list:
    """Sorted distinct gender codes of the current records; superseded editions don't count."""
    current = current_records(responses.select(study.RECORD_KEY, "edition", "received_at", study.GENDER))
    return sorted_distinct_values(current, study.GENDER, len(study.GENDER_LEVELS) + 1)


def clean_survey_from(responses: DataFrame, codebook: Codebook, extra: Sequence[str] = (),
                      genders: list | None = None) -> DataFrame:
    """Clean survey rows; the gender codes are learned from the current records unless given."""
    return clean_current(current_analysis_records(responses, extra), codebook, extra,
                         gender_values=genders if genders is not None else gender_values(responses))


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, complete-case survey rows: one per respondent with no missing answer; written as a
    table that keeps the labels and level orders."""
    return save_table(clean_survey_from(read_table(spark, data_dir, "responses"), read_codebook(spark, data_dir)),
                      data_dir, "clean_survey")


def survey_columns() -> list[str]:
    return [study.RECORD_KEY] + study.ANALYSIS


def variable_label_list_of(var_labels: DataFrame) -> DataFrame:
    """Each loaded column with its trimmed variable label, empty when absent."""
    spark = var_labels.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(survey_columns())], "variable string, _pos int")
    labels = var_labels.groupBy("variable").agg(F.max(F.trim(F.col("label"))).alias("label"))
    return (names.join(F.broadcast(labels), "variable", "left")
            .select("variable", F.coalesce(F.col("label"), F.lit("")).alias("label"), "_pos")
            .orderBy("_pos").drop("_pos"))


def variable_label_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return variable_label_list_of(read_table(spark, data_dir, "var_labels"))


VARIABLE_LABEL_LIST_SQL = """
WITH names(variable) AS (VALUES ('resp_id'), ('isced'), ('female'), ('multimorbidity'), ('multidisc'),
  ('childpr'), ('famfinpr'), ('praccom'), ('etnmin'), ('soccap'), ('alcfrq'), ('alternattr'), ('bmi'),
  ('cigday'), ('freshdiet'), ('income'), ('occhaz'), ('physact'), ('uemp3m2'), ('depression'))
SELECT n.variable, coalesce(trim(v.label), '') AS label
FROM names n LEFT JOIN var_labels v ON v.variable = n.variable
"""


def factor_level_codes_of(current: DataFrame, codebook: Codebook) -> DataFrame:
    """Ordered levels of every categorical survey column with their one-based index."""
    spark = current.sparkSession
    rows = []
    for c in study.ANALYSIS:
        if codebook.is_labelled(c):
            for i, (code, label) in enumerate(codebook.value_labels[c]):
                rows.append((c, int(code), label, i + 1))
    values = sorted_distinct_values(current, study.GENDER, len(study.GENDER_LEVELS) + 1)
    if len(values) != len(study.GENDER_LEVELS):
        raise ValueError(f"{study.GENDER} has {len(values)} distinct values; expected {len(study.GENDER_LEVELS)}")
    for i, (v, name) in enumerate(zip(values, study.GENDER_LEVELS)):
        rows.append((study.GENDER, int(v), name, i + 1))
    return spark.createDataFrame(rows, "variable string, code int, level string, level_index int")


def factor_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_level_codes_of(current_analysis_records(read_table(spark, data_dir, "responses")),
                                 read_codebook(spark, data_dir, with_variable_labels=False))


def unlabelled_codes_of(current: DataFrame, codebook: Codebook) -> DataFrame:
    """Codes of labelled answer columns that have no value label, with their row counts."""
    labelled = [c for c in study.ANSWERS if codebook.is_labelled(c)]
    misses = F.array(*[
        F.when(F.col(c).isNotNull() & ~codebook.has_label(c, c),
               F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("code")))
        for c in labelled])
    return (current.select(F.explode(F.filter(misses, lambda x: x.isNotNull())).alias("m"))
            .groupBy("m.variable", "m.code").agg(F.count(F.lit(1)).alias("n")))


def unlabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "responses")
    current = current_records(responses.select(study.RECORD_KEY, "edition", "received_at", *study.ANSWERS))
    return unlabelled_codes_of(current,
                               read_codebook(spark, data_dir, with_variable_labels=False))


def codebook_conflicts_of(value_labels: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Repeated and conflicting value-label rows, and labels of columns that do not exist."""
    known = F.col("variable").isin(list(known_columns))
    return (value_labels.groupBy("variable", "code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.trim(F.col("label"))).alias("n_labels"))
            .where((F.col("n_rows") > 1) | ~known)
            .select("variable", "code", "n_rows", "n_labels",
                    F.when(~known, "unknown_variable").when(F.col("n_labels") > 1, "conflict")
                    .otherwise("repeated").alias("issue")))


def codebook_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return codebook_conflicts_of(read_table(spark, data_dir, "value_labels"),
                                 read_table(spark, data_dir, "responses").columns)


def codebook_report_of(current: DataFrame, codebook: Codebook) -> DataFrame:
    """Position, name, label, level count or observed code range of every loaded column."""
    spark = current.sparkSession
    cols = survey_columns()
    ranges = current.agg(*[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in cols],
                         *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in cols])
    info = spark.createDataFrame(
        [(i + 1, c, codebook.label_of(c), codebook.is_labelled(c),
          len(codebook.levels(c)) if codebook.is_labelled(c) else None) for i, c in enumerate(cols)],
        "position int, variable string, label string, labelled boolean, n_levels int")
    long = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"min_{c}").alias("min_value"),
                 F.col(f"max_{c}").alias("max_value")) for c in cols])).alias("r")).select("r.*")
    return info.join(F.broadcast(long), "variable").select(
        "position", "variable", "label", "labelled", "n_levels", "min_value", "max_value")


def codebook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return codebook_report_of(current_analysis_records(read_table(spark, data_dir, "responses")),
                              read_codebook(spark, data_dir))


LABELLED_ANALYSIS = ["isced", "multimorbidity", "multidisc", "childpr", "famfinpr", "praccom", "alcfrq", "alternattr"]


def _decoded_survey_sql(complete_cases: bool) -> str:
    """DuckDB SQL for the loaded survey (or, with `complete_cases`, the clean rows with gender
    named and cntry kept), used as a test reference."""
    cols, joins = [], []
    for c in study.ANALYSIS:
        if c in LABELLED_ANALYSIS:
            joins.append(f"LEFT JOIN vl AS v_{c} ON v_{c}.variable = '{c}' AND v_{c}.code = l.{c}")
            cols.append(f"v_{c}.label AS {c}")
        elif c == study.GENDER and complete_cases:
            cols.append("CASE WHEN l.female = g.f0 THEN 'Male' WHEN l.female = g.f1 THEN 'Female' END AS female")
        else:
            cols.append(f"CAST(l.{c} AS DOUBLE) AS {c}")
    keep = "l.resp_id, l.cntry, " if complete_cases else "l.resp_id, "
    where = " AND ".join(f"{c} IS NOT NULL" for c in study.ANALYSIS) if complete_cases else "true"
    return f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY edition DESC, received_at DESC) AS rn
    FROM responses) WHERE rn = 1),
vl AS (SELECT variable, code, min(trim(label)) AS label FROM value_labels GROUP BY variable, code),
g AS (SELECT min(female) AS f0, max(female) AS f1 FROM latest),
decoded AS (
  SELECT {keep}{", ".join(cols)}
  FROM latest l CROSS JOIN g {" ".join(joins)})
SELECT * FROM decoded WHERE {where}
"""


def _clean_survey_sql() -> str:
    return _decoded_survey_sql(complete_cases=True)


LOADED_SURVEY_SQL = _decoded_survey_sql(complete_cases=False)
CLEAN_SURVEY_SQL = _clean_survey_sql()

# Reference SQL for clean_survey's own output, which leaves out the country kept above for
# the per-country tables.
CLEAN_SURVEY_OUTPUT_SQL = f"SELECT * EXCLUDE (cntry) FROM ({CLEAN_SURVEY_SQL})"


CODEBOOK_CONFLICTS_SQL = """
SELECT variable, code, count(*) AS n_rows, count(DISTINCT trim(label)) AS n_labels,
       CASE WHEN variable NOT IN (SELECT column_name FROM (DESCRIBE responses)) THEN 'unknown_variable'
            WHEN count(DISTINCT trim(label)) > 1 THEN 'conflict' ELSE 'repeated' END AS issue
FROM value_labels GROUP BY variable, code
HAVING count(*) > 1 OR variable NOT IN (SELECT column_name FROM (DESCRIBE responses))
"""


def _unlabelled_codes_sql() -> str:
    parts = [f"SELECT '{c}' AS variable, CAST({c} AS INTEGER) AS code FROM latest WHERE {c} IS NOT NULL"
             for c in study.ANSWERS]
    return f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY edition DESC, received_at DESC) AS rn
    FROM responses) WHERE rn = 1),
cells AS ({" UNION ALL ".join(parts)})
SELECT variable, code, count(*) AS n FROM cells
WHERE variable IN (SELECT variable FROM value_labels)
  AND (variable, code) NOT IN (SELECT (variable, code) FROM value_labels)
GROUP BY variable, code
"""


UNLABELLED_CODES_SQL = _unlabelled_codes_sql()
