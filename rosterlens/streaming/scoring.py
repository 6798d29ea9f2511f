"""Stateless streaming jobs that score rows using precomputed baselines or a pretrained model."""

from pyspark.sql import DataFrame

from rosterlens.model.classifier import AttritionModel
from rosterlens.operators.baselines import Baselines
from rosterlens.operators.features import HIGH_RISK_SCORE, RISK_BASELINES, add_features
from rosterlens.sources.schemas import ATTRITION_CASES, TALENT_PROFILES
from rosterlens.streaming.feed import StreamConfig, RunningJob


def start_high_risk_alerts(
    feed: StreamConfig, population: DataFrame | None = None
) -> RunningJob:
    """Append an alert for each incoming talent profile with a high risk score.

    The first run computes and saves baselines from ``population``, which defaults to the profiles
    currently in the source. Later runs reuse the saved baselines, so a score never depends on when
    the profile arrived.
    """
    baselines_path = feed.path("baselines")
    if feed.has_started():
        baselines = Baselines.load(feed.spark, baselines_path, RISK_BASELINES)
    else:
        population = (
            feed.read_so_far(TALENT_PROFILES) if population is None else population
        )
        baselines = Baselines.measure(population, RISK_BASELINES)
        baselines.save(baselines_path)
    score_col = "attrition_risk_score"
    settings = feed.config.feature_engineering
    scored_df = add_features(
        feed.read(TALENT_PROFILES), [score_col], settings, baselines=baselines
    )
    alerts_df = scored_df.filter(f"{score_col} >= {HIGH_RISK_SCORE}")
    return feed.append(
        alerts_df.select("employee_id", "department", "job_level", score_col)
    )


def start_attrition_scores(
    feed: StreamConfig, model: AttritionModel | None = None
) -> RunningJob:
    """Append an attrition prediction for each incoming employee record.

    The first run saves ``model`` in the job's directory, fitting one on the available cases if
    none is given. Later runs load the saved model without retraining.
    """
    model_path = feed.path("attrition_model.json")
    if not feed.has_started():
        (model or AttritionModel.fit(feed.read_so_far(ATTRITION_CASES))).save(
            feed.spark, model_path
        )
    model = AttritionModel.load(feed.spark, model_path)
    schema = {**ATTRITION_CASES, **dict.fromkeys(model.coefficients, "double")}
    scored_df = model.score(feed.read(schema))
    return feed.append(scored_df.select("employee_id", "probability", "predicted"))
