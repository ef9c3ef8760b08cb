"""Export of the study's report tables under a run date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from stratiform.plans.features import prepare
from stratiform.plans.importance import loadings_table, pca_of
from stratiform.plans.tables import descriptive_statistics_of, stratum_frequency_table_of
from stratiform.sources.results import export_tables, results_folder


def export_report_tables(spark: SparkSession, data_dir: str, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the frequency table, the descriptive statistics and the PCA loadings under root."""
    p = prepare(spark, data_dir)
    tables = {
        "stratum_frequency_table": stratum_frequency_table_of(p.clean),
        "descriptive_statistics_table": descriptive_statistics_of(p.clean, p.codebook),
        "importance_pca_loadings": loadings_table(pca_of(p)),
    }
    return export_tables(tables, root, run_date)


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report tables under today's date, replacing an earlier export of the same day;
    returns the manifest."""
    return export_report_tables(spark, data_dir, os.path.join(results_folder(spark, data_dir), "exports"))
