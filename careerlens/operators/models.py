"""Learned models over job histories, trained with Spark ML.

* Salary: a log-salary regression on title, location, start year and the
  job's place in its history, compared on held-out people with the
  per-title median salary.
* Next title: a first-order Markov model of title moves, compared on
  held-out people with always guessing the most common move target.

Features are computed per row with array functions over the record's own
history (no shuffle); the hold-out split hashes the person id, so it is
stable across reruns and cluster sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.operators.history import of_known_people, weighted_moves
from careerlens.session import ensure_checkpoint_dir, fresh_path

MIN_SALARY = 1_000
MAX_SALARY = 10_000_000
HOLDOUT_SHARE = 0.2


def in_holdout(id_col: str = "id", share: float = HOLDOUT_SHARE, salt: str = "holdout") -> Column:
    """Deterministic person-level split: hash of the id into [0, 1)."""
    h = F.pmod(F.xxhash64(F.lit(salt), F.col(id_col)), F.lit(1_000_000))
    return (h.cast("double") / 1_000_000.0) < share


def salary_features(profiles: DataFrame) -> DataFrame:
    """One row per non-null history element with model features.

    ``pos`` is the element's place in the stored array, ``n_hist`` the
    history length, ``n_earlier`` how many jobs of the same record started
    before it (its chronological place) -- all computed inside the record,
    with no shuffle.
    """
    hist = F.col("profile.jobHistory")
    # Sorted once for each record, missing dates first: a job's place is then a plain lookup.
    starts = F.sort_array(hist["fromDate"])
    rows = profiles.select(
        "id", hist.alias("hist"), F.size(hist).alias("n_hist"), starts.alias("starts"),
        F.array_position(starts, F.array_min(starts)).alias("first_start"),
    ).select("id", "n_hist", "starts", "first_start", F.posexplode("hist").alias("pos", "job")).filter(
        F.col("job").isNotNull())
    earlier = F.array_position("starts", F.col("job.fromDate")) - F.col("first_start")
    return rows.select(
        "id",
        F.col("job.title").alias("title"),
        F.col("job.location").alias("location"),
        F.col("job.salary").alias("salary"),
        F.col("job.fromDate").alias("fromDate"),
        F.col("pos").cast("double").alias("pos"),
        F.col("n_hist").cast("double").alias("n_hist"),
        F.when(F.col("job.fromDate").isNull(), F.lit(-1.0)).otherwise(earlier.cast("double")).alias("n_earlier"),
        F.coalesce(F.year("job.fromDate"), F.lit(2000)).cast("double").alias("year"),
        F.col("job.fromDate").isNull().cast("double").alias("no_date"),
    ).withColumn("title_key", _category("title")).withColumn("location_key", _category("location"))


def _category(name: str) -> Column:
    """A never-empty category label: ``v:<text>`` for a value, ``n:`` for null."""
    return F.when(F.col(name).isNull(), F.lit("n:")).otherwise(F.concat(F.lit("v:"), F.col(name)))


def _trainable(features: DataFrame) -> DataFrame:
    return features.filter(F.col("salary").between(MIN_SALARY, MAX_SALARY))


def salary_pipeline(reg_param: float = 0.01, hashed_size: int = 1 << 15) -> Pipeline:
    """A linear model of log salary.

    Titles and locations are hashed to ``hashed_size`` features, so the model
    has a fixed size and no list of all titles is gathered on the driver.
    """
    stages = [
        FeatureHasher(inputCols=["title_key", "location_key"], outputCol="labels", numFeatures=hashed_size),
        VectorAssembler(inputCols=["labels", "year", "pos", "n_hist", "n_earlier", "no_date"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_salary", predictionCol="log_pred",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=100, loss="huber"),
    ]
    return Pipeline(stages=stages)


@dataclass
class SalaryModelResult:
    """A fitted salary model and its hold-out comparison."""

    model: PipelineModel
    metrics: DataFrame


def median_abs_rel_error(pred: DataFrame, pred_col: str) -> Column:
    """Median of |prediction - salary| / salary, from a quantile sketch
    (rank error below 0.01%), so the hold-out size does not matter."""
    return F.percentile_approx(F.abs(F.col(pred_col) - F.col("salary")) / F.col("salary"), 0.5, 10_000)


def fit_salary_model(features: DataFrame, holdout_share: float = HOLDOUT_SHARE) -> SalaryModelResult:
    """Fit on people outside the hold-out; compare on the hold-out.

    ``metrics`` is one row: hold-out rows, the model's median absolute
    relative error and that of predicting each title's training median.
    """
    labelled = _trainable(features).withColumn("log_salary", F.log(F.col("salary").cast("double")))
    train = labelled.filter(~in_holdout("id", holdout_share))
    test = labelled.filter(in_holdout("id", holdout_share))
    *encoders, regression = salary_pipeline().getStages()
    # Fitting reads its rows several times, so they are encoded once and kept.  The assembler
    # names every hashed feature; without these names the tasks of each step stay small.
    encoded = PipelineModel(encoders).transform(train).select(
        "title_key", "salary", "log_salary", F.col("features").alias("features", metadata={}))
    path = fresh_path(features.sparkSession, "salary-training")
    encoded.write.parquet(path)
    train = features.sparkSession.read.schema(encoded.schema).parquet(path)
    model = PipelineModel([*encoders, regression.fit(train)])
    scored = model.transform(test).withColumn("predicted_salary", F.exp("log_pred"))
    title_median = train.groupBy("title_key").agg(F.percentile_approx("salary", 0.5, 10_000).alias("med"))
    overall = train.agg(F.percentile_approx("salary", 0.5, 10_000).alias("m")).select("m").scalar()
    scored = scored.join(title_median, "title_key", "left").withColumn(
        "baseline_salary", F.coalesce(F.col("med"), overall).cast("double"))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        median_abs_rel_error(scored, "predicted_salary").alias("model_error"),
        median_abs_rel_error(scored, "baseline_salary").alias("baseline_error"),
    )
    return SalaryModelResult(model=model, metrics=metrics)


def predict_missing_salaries(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted salary for every job row whose salary is null."""
    missing = features.filter(F.col("salary").isNull())
    return model.transform(missing).select(
        "id", "title", "location", "fromDate", F.exp("log_pred").alias("predicted_salary"))


# --- next title ---------------------------------------------------------------------------

def next_title_table(moves: DataFrame, smoothing: float = 50.0) -> DataFrame:
    """Per from_title, the most likely next title.

    Scores are counts smoothed towards the overall distribution of move
    targets: ``(n(from, to) + a * P(to)) / (n(from) + a)``.  Titles seen
    rarely as a source therefore fall back to the overall favourite, which
    is always a candidate.  Ties go to the least title.  All tables are
    bounded by the title vocabulary.
    """
    counts = moves.groupBy("from_title", "to_title").agg(F.sum("n").alias("n"))
    targets = moves.groupBy("to_title").agg(F.sum("n").alias("t"))
    total = targets.agg(F.sum("t")).scalar()
    prior = targets.select("to_title", (F.col("t") / total).alias("prior"))
    top = targets.orderBy(F.col("t").desc(), "to_title").limit(1).select("to_title").scalar()
    sources = counts.groupBy("from_title").agg(F.sum("n").alias("n_from"))
    fallback = sources.select("from_title", top.alias("to_title"), F.lit(0).cast("long").alias("n"))
    cands = counts.unionByName(fallback).groupBy("from_title", "to_title").agg(F.sum("n").alias("n"))
    a = F.lit(smoothing)
    scored = cands.join(sources, "from_title").join(prior, "to_title").withColumn(
        "score", (F.col("n") + a * F.col("prior")) / (F.col("n_from") + a))
    w = Window.partitionBy("from_title").orderBy(F.col("score").desc(), F.col("to_title"))
    return (
        scored.withColumn("rk", F.row_number().over(w))
        .filter(F.col("rk") == 1)
        .select("from_title", F.col("to_title").alias("predicted_title"), F.col("score").alias("probability"))
    )


def title_moves(jobs: DataFrame) -> DataFrame:
    """Weighted moves between non-null titles (see
    :func:`careerlens.operators.history.weighted_moves`)."""
    return weighted_moves(jobs)


def _accuracy(table: DataFrame, moves: DataFrame, fallback: str) -> DataFrame:
    scored = moves.join(table, "from_title", "left").withColumn(
        "predicted_title", F.coalesce("predicted_title", F.lit(fallback)))
    n = F.col("n")
    return scored.agg(
        F.sum(n).alias("n_holdout"),
        (F.sum(F.when(F.col("predicted_title") == F.col("to_title"), n).otherwise(0)) / F.sum(n))
        .alias("model_accuracy"),
        (F.sum(F.when(F.col("to_title") == fallback, n).otherwise(0)) / F.sum(n)).alias("baseline_accuracy"),
    )


SMOOTHING_GRID = (5.0, 50.0, 500.0, 5000.0)


def fit_next_title(jobs: DataFrame, holdout_share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Train the transition table on people outside the hold-out and
    return it with one row of hold-out accuracy against the baseline of
    always predicting the most common move target.

    The smoothing strength is chosen on a validation split of the training
    people (a second, independent hash of the id).  Moves are counted once per
    part of the people; all tables are made from these counts.
    """
    ensure_checkpoint_dir(jobs.sparkSession)
    moves = title_moves(of_known_people(jobs)).groupBy(
        "from_title", "to_title", in_holdout("id", holdout_share).alias("test"),
        in_holdout("id", holdout_share, salt="validation").alias("valid"),
    ).agg(F.sum("n").alias("n")).checkpoint()
    train, test = moves.filter("not test"), moves.filter("test")
    inner, valid = train.filter("not valid"), train.filter("valid")
    inner_top = _top_target(inner)
    best = max(
        SMOOTHING_GRID,
        key=lambda a: _accuracy(next_title_table(inner, a), valid, inner_top).first()["model_accuracy"] or 0.0,
    )
    table = next_title_table(train, best)
    metrics = _accuracy(table, test, _top_target(train)).withColumn("smoothing", F.lit(best))
    return table, metrics


def _top_target(moves: DataFrame) -> str:
    row = moves.groupBy("to_title").agg(F.sum("n").alias("n")).orderBy(
        F.col("n").desc(), "to_title").first()
    return row["to_title"] if row else ""


def predict_next_titles(table: DataFrame, latest: DataFrame) -> DataFrame:
    """For each person's latest job, the predicted title of the next one."""
    return latest.filter(F.col("title").isNotNull()).join(
        table, latest["title"] == table["from_title"], "left").select(
        "id", F.col("title").alias("current_title"), "predicted_title", "probability")
