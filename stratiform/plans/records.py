"""Record keeping: current versions, repeated deliveries, edition audits and code edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.operators.records import latest_per_key, tasks_for
from stratiform.plans import study
from stratiform.session import read_table
from stratiform.sources.keyed import result_table


def current_records(responses: DataFrame) -> DataFrame:
    """One row per respondent: the highest edition, then the latest arrival. `responses` is a scan of stored rows."""
    return latest_per_key(responses, [study.RECORD_KEY], ["edition", "received_at"], tasks_for(responses.select(study.RECORD_KEY)))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each respondent's record from repeated and corrected deliveries.

    The table of current records is kept by respondent; only partitions with a respondent whose
    record has changed since the last run are written again.
    """
    table = result_table(spark, data_dir, "current_records", [study.RECORD_KEY])
    return table.replace_changed(current_records(read_table(spark, data_dir, "responses")))


def repeated_records_of(responses: DataFrame) -> DataFrame:
    """Per delivered file: records delivered more than once and the rows beyond the first."""
    per_record = (responses.groupBy("source_file", study.RECORD_KEY, "edition")
                  .agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1))
    return (per_record.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("copies") - 1).alias("extra_rows")))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_records_of(read_table(spark, data_dir, "responses"))


REPEATED_RECORDS_SQL = """
SELECT source_file, count(*) AS records, sum(copies - 1) AS extra_rows
FROM (SELECT source_file, resp_id, edition, count(*) AS copies
      FROM responses GROUP BY source_file, resp_id, edition HAVING count(*) > 1)
GROUP BY source_file
"""

LATEST_RESPONSES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY edition DESC, received_at DESC) AS rn
  FROM responses) WHERE rn = 1
"""


def edition_changes_of(responses: DataFrame) -> DataFrame:
    """Answers that differ between each edition and the next lower edition of a respondent.

    One window partitioned by respondent and ordered by edition pairs each row with the row
    before it. Copies of a record are identical, so a row whose predecessor has the same
    edition is a copy and is skipped; a respondent has only a few rows, so every window
    partition is tiny, and the single shuffle also removes the need for a separate
    de-duplication. Answers are compared null-safely.
    """
    key = study.RECORD_KEY
    w = Window.partitionBy(key).orderBy("edition")
    prev = F.lag(F.struct(F.col("edition").alias("_edition"),
                          *[F.col(c).cast("double").alias(c) for c in study.ANSWERS])).over(w)
    paired = (responses.select(key, "edition", *study.ANSWERS, prev.alias("_prev"))
              .where(F.col("_prev").isNotNull() & (F.col("_prev._edition") != F.col("edition"))))
    changes = F.array(*[
        F.when(~F.col(c).cast("double").eqNullSafe(F.col(f"_prev.{c}")),
               F.struct(F.lit(c).alias("variable"), F.col(f"_prev.{c}").alias("old_value"),
                        F.col(c).cast("double").alias("new_value")))
        for c in study.ANSWERS])
    return (paired.select(key, "edition", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select(key, "edition", "c.variable", "c.old_value", "c.new_value"))


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return edition_changes_of(read_table(spark, data_dir, "responses"))
