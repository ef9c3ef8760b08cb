"""Weights of the complete cases, so that results speak for everyone interviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.operators.labels import sorted_distinct_values
from stratiform.operators.weighting import representative_weights, share_errors
from stratiform.plans import study
from stratiform.plans.survey import clean_current, current_analysis_records, decode_survey, read_codebook
from stratiform.session import read_table, write_and_read
from stratiform.sources.results import save_table

WEIGHTED = ["cntry", *study.STRATA]
MAX_SHARE_ERROR = 1e-8


def weight_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per complete case, by which countries, education levels, genders and multimorbidity
    have the shares that they have among everyone interviewed.

    The weighted shares are checked on the weighted rows before the table is kept.
    """
    codebook = read_codebook(spark, data_dir)
    current = write_and_read(current_analysis_records(read_table(spark, data_dir, "responses"), ["cntry"]), "current-answers")
    genders = sorted_distinct_values(current, study.GENDER, len(study.GENDER_LEVELS) + 1)
    complete = clean_current(current, codebook, ["cntry"], gender_values=genders).select(study.RECORD_KEY, *WEIGHTED)
    names = F.create_map(*[F.lit(x) for v, name in zip(genders, study.GENDER_LEVELS, strict=True) for x in (float(v), name)])
    everyone = decode_survey(current, codebook, ["cntry"]).select(*WEIGHTED).withColumn(
        study.GENDER, F.try_element_at(names, F.col(study.GENDER)))
    weighted = write_and_read(representative_weights(complete, everyone, WEIGHTED), "weights")
    errors = share_errors(weighted, everyone, WEIGHTED)
    if max(errors.values()) > MAX_SHARE_ERROR:
        raise ValueError(f"weighted shares miss their targets: {errors}")
    return save_table(weighted, data_dir, "complete_case_weights")
