"""Choice of the boosted-tree settings on weeks that no model has seen.

The model inputs are cut twice as they would have been at a past date: once
for fitting, labelled with a week that was known at the later date, and once at
the later date, to predict a week after it. The label lies seven weeks ahead of
the inputs both times, as in the forecast job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.plans.demand_model import JobPaths, anchor_table, assembler_input, demand_pipeline, model_frame, prepare
from demandlens.session import new_work_dir
from demandlens.sources.sinks import is_committed, read_staged, write_table

# (depth, learning rate) of the fits, and the numbers of trees at which each is judged.
FITS = ((3, 0.1), (5, 0.1), (3, 0.3))
TREES = (35, 70)


def labelled_frame(spark: SparkSession, data_dir: str, paths: JobPaths, week: int, settings: ForecastSettings) -> DataFrame:
    """Model inputs of weeks ``week + 7 .. week + 14``, as known when they ended, with the units of ``week``.

    One row per target SKU with a counted record up to the end of ``week``; for
    week 0, the newest, in any week. The frame is written and read back.
    """
    path = f"{paths.root}/labelled/week={week}"
    if not is_committed(spark, path):
        at = settings.at_anchor(settings.anchor - dt.timedelta(days=7 * (week + settings.train_offset)))
        inputs = model_frame(anchor_table(spark, data_dir, paths, at.anchor, at), "score", at)
        sales = read_staged(spark, paths.staged_sales)
        if week:
            sales = sales.where(F.col("own_week") >= week)
        units = F.sum(F.when(F.col("own_week") == week, F.col("goods_num")))
        labels = sales.groupBy("sku_id").agg(F.coalesce(units, F.lit(0)).cast("double").alias("label"))
        write_table(assembler_input(inputs.join(labels, "sku_id"), at), path)
    return read_staged(spark, path)


def tune_demand_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    fits: Sequence[tuple[int, float]] = FITS,
    trees: Sequence[int] = TREES,
) -> DataFrame:
    """Error of several model settings on the newest week, and the setting to choose.

    Every setting learns the units of week 7 from weeks 14..21 and predicts
    those of week 0 from weeks 7..14. A boosted model holds all smaller ones with
    the same depth and rate, so one fit judges every number of trees. Fits run
    as concurrent Spark jobs. Of equal errors, the smallest setting is chosen.

    One row per setting: ``skus`` judged, their root mean squared error
    ``rmse``, and ``chosen`` for the best.
    """
    paths = JobPaths(work_dir or new_work_dir(spark, "model-tuning"))
    prepare(spark, data_dir, paths, settings)
    known, unseen = (labelled_frame(spark, data_dir, paths, week, settings) for week in (settings.train_offset, 0))
    known = known.repartition(settings.training_partitions, "sku_id").sortWithinPartitions("sku_id").persist()
    skus = unseen.count()

    def judge(fit: tuple[int, float]) -> list[tuple]:
        depth, rate = fit
        model = demand_pipeline(replace(settings, n_trees=max(trees), max_depth=depth, step_size=rate)).fit(known)
        assembler, boosted = model.stages
        squares = boosted.evaluateEachIteration(assembler.transform(unseen), "squared")
        return [(n, depth, float(rate), skus, squares[n - 1] ** 0.5) for n in trees]

    try:
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            rows = [row for found in pool.map(judge, fits) for row in found]
    finally:
        known.unpersist()
    best = min(rows, key=lambda row: (row[4], row))
    return spark.createDataFrame([(*row, row is best) for row in rows], "trees int, depth int, learning_rate double, skus bigint, rmse double, chosen boolean")
