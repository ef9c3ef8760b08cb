"""The study's feature recipe: fitting, prepared rows, learned statistics, new deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratiform.operators.labels import Codebook
from stratiform.operators.recipe import FittedRecipe, RecipeSpec, fit_recipe
from stratiform.plans import study
from stratiform.plans.survey import clean_survey_from, read_codebook
from stratiform.session import read_table, write_and_read
from stratiform.sources.results import save_table


def study_recipe() -> RecipeSpec:
    return RecipeSpec(predictors=study.PREDICTORS, ordinal=study.ORDINAL_PREDICTORS,
                      nominal=study.NOMINAL_PREDICTORS)


@dataclass
class Prepared:
    codebook: Codebook
    clean: DataFrame
    recipe: FittedRecipe
    rows: DataFrame


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Clean rows, the recipe learned on them, and the prepared modelling rows."""
    codebook = read_codebook(spark, data_dir)
    clean = write_and_read(clean_survey_from(read_table(spark, data_dir, "responses"), codebook), "clean-survey")
    recipe = fit_recipe(clean, study_recipe())
    rows = recipe.transform(clean, [study.RECORD_KEY, *study.STRATA], study.OUTCOME)
    return Prepared(codebook, clean, recipe, rows)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared modelling rows: keys, strata as text, kept scaled predictors, outcome.

    The learned recipe is kept as table `recipe`; `FittedRecipe.from_json` applies it to new rows.
    """
    p = prepare(spark, data_dir)
    save_table(spark.createDataFrame([(p.recipe.to_json(),)], "recipe string"), data_dir, "recipe")
    return p.rows


def recipe_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the recipe learned: mean, sd, and whether and why each predictor was removed."""
    p = prepare(spark, data_dir)
    return spark.createDataFrame(p.recipe.statistics(),
                                 "predictor string, mean double, sd double, kept boolean, drop_reason string")
