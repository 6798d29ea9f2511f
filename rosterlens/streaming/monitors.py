"""Streaming jobs that maintain small reports on pay gaps and prediction quality."""

from pyspark.sql.functions import avg, bround, col, count, isnotnull, trunc, when

from rosterlens.functions.dates import to_utc_date
from rosterlens.functions.numbers import is_finite, percent_below
from rosterlens.operators.evaluation import confusion_metrics, confusion_counts
from rosterlens.sources.schemas import PAY_RECORDS, SCORE_LOG
from rosterlens.streaming.feed import StreamConfig, RunningJob
from rosterlens.vocabulary import FEMALE, MALE


def start_pay_gap(feed: StreamConfig) -> RunningJob:
    """Maintain the mean pay gap between women and men for each job level."""
    gender = col("gender")
    male_salary, female_salary = (
        when(gender == label, col("salary")) for label in (MALE, FEMALE)
    )
    pay_gap_df = (
        feed.read(PAY_RECORDS)
        .filter(
            isnotnull("job_level") & gender.isin(MALE, FEMALE) & is_finite("salary")
        )
        .groupBy("job_level")
        .agg(
            count(male_salary).alias("count_male"),
            count(female_salary).alias("count_female"),
            avg(male_salary).alias("mean_male"),
            avg(female_salary).alias("mean_female"),
        )
        .withColumn(
            "gap_vs_male_percent", bround(percent_below("mean_female", "mean_male"), 2)
        )
    )
    return feed.upsert(pay_gap_df, ["job_level"], few_keys=True)


def start_monthly_metrics(feed: StreamConfig) -> RunningJob:
    """Maintain a confusion matrix per tool and UTC month. Late scores update their original month."""
    month = trunc(to_utc_date("scored_at"), "month").alias("month_start")
    key = ["tool", "month_start"]
    metrics_df = confusion_counts(feed.read(SCORE_LOG), ["tool", month]).select(
        *key,
        "tp",
        "fp",
        "fn",
        "tn",
        *confusion_metrics("precision", "recall", decimals=4)
    )
    return feed.upsert(metrics_df, key, few_keys=True)
