"""Social metric jobs: calendar rollups, ratios, resampling, filling and card values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.operators import filters as FL
from kpiflow.operators import kpi
from kpiflow.operators import resample as R
from kpiflow.plans.common import latest_time, scalar, to_date
from kpiflow.sources.tables import AVERAGED_METRICS, SOCIAL_METRIC_SPEC, SUMMED_METRICS, read_table

METRICS = SUMMED_METRICS + AVERAGED_METRICS
INTEREST = "tw_mentions"
FEATURES = ["tw_emojis_count", "tw_replies_from_followers", "tw_replies_from_following", "tw_reply_hashtags"]


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "social_metrics")


def _spec_aggregates(df: DataFrame, spec=None):
    types = dict(df.dtypes)
    return R.spec_aggregates(spec or SOCIAL_METRIC_SPEC, types)


def social_metrics_calendar_rollup(spark: SparkSession, root: str, period: str = "W") -> DataFrame:
    """Hourly metrics rolled up to weeks, months or quarters (sums and means), gaps included."""
    df = _metrics(spark, root)
    out = R.resample_calendar(df, "metric_ts", period, _spec_aggregates(df))
    return out.select("period_end", "period_start", *METRICS)


def social_metrics_rollup_by_topic(spark: SparkSession, root: str, period: str = "W") -> DataFrame:
    """The calendar rollup for every topic at once, one gap-filled series per topic."""
    df = _metrics(spark, root)
    out = R.resample_calendar(df, "metric_ts", period, _spec_aggregates(df), by=["topic"])
    return out.select("topic", "period_end", "period_start", *METRICS)


def resample_metrics(spark: SparkSession, root: str, width_seconds: int = 10800, origin=None,
                     spec: dict[str, str] | None = None) -> DataFrame:
    """Metrics in fixed-width buckets from the first day's midnight, empty buckets emitted.

    ``spec`` names the aggregate (sum, mean or count) of each column to return;
    by default all metrics are summed or averaged. An empty bucket counts 0.
    """
    spec = dict(spec or SOCIAL_METRIC_SPEC)
    df = _metrics(spark, root)
    origin = origin if origin is not None else R.origin_of(df, "metric_ts")
    if origin is None:
        return df.select(F.col("metric_ts").alias("bucket_start"), *spec).limit(0)
    out = R.resample_fixed(df, "metric_ts", width_seconds, _spec_aggregates(df, spec), origin)
    return out.na.fill(0, [c for c, how in spec.items() if how == "count"]).select("bucket_start", *spec)


def _ratio_names(features: Sequence[str]) -> list[str]:
    names = [N.last_token(f) for f in features]
    if len(set(names)) != len(names):
        raise ValueError(f"ratio columns would clash: {names}")
    return names


def social_ratio_timeline(spark: SparkSession, root: str, period: str = "M", interest: str = INTEREST,
                          features: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Per calendar period, the summed interest metric over each feature's sum, one column per feature."""
    return _ratio_timeline(_metrics(spark, root), period, interest, list(features), by=[])


def social_ratio_timeline_by_topic(spark: SparkSession, root: str, period: str = "M", interest: str = INTEREST,
                                   features: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """The ratio timeline for every topic at once, each topic's periods gap-filled."""
    return _ratio_timeline(_metrics(spark, root), period, interest, list(features), by=["topic"])


def _ratio_timeline(df: DataFrame, period: str, interest: str, features: list[str], by: list[str]) -> DataFrame:
    """Sums per (series, period) over a dense period grid, then guarded divisions.

    A ratio is 0 when the interest sums to 0 and null when only the feature
    does; empty periods sum to 0.
    """
    names = _ratio_names(features)
    sums = [F.sum(interest).alias("_i")] + [F.sum(f).alias(f"_f{n}") for n, f in enumerate(features)]
    rolled = R.resample_calendar(df, "metric_ts", period, sums, by=by)
    i = F.coalesce(F.col("_i"), F.lit(0)).cast("double")
    ratios = []
    for n, name in enumerate(names):
        f = F.coalesce(F.col(f"_f{n}"), F.lit(0)).cast("double")
        ratios.append(F.when(i == 0, F.lit(0.0)).otherwise(F.try_divide(i, f)).alias(name))
    return rolled.select(*by, "period_end", "period_start", *ratios)


def social_ratio_cards(spark: SparkSession, root: str, start=None, end=None, interest: str = INTEREST,
                       features: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """Interest per unit of each feature over a date range, rounded to 3 places, with a title.

    Without bounds the range is the 90 days ending on the latest metric date.
    """
    df = _metrics(spark, root)
    if end is None:
        end = scalar(df, F.max(F.to_date("metric_ts")))
    if start is None:
        start = to_date(end) - timedelta(days=89)
    rows = FL.day_range(df, "metric_ts", start, end)
    return kpi.ratio_cards(rows, interest, list(features))


def fill_missing_metrics(spark: SparkSession, root: str, mode: str = "fill") -> DataFrame:
    """Zero-fill null and NaN metric values, or drop incomplete rows."""
    df = _metrics(spark, root)
    if mode == "drop":
        nan_free = F.lit(True)
        for c in AVERAGED_METRICS:
            nan_free = nan_free & ~F.isnan(F.col(c))
        return df.na.drop(how="any").where(nan_free)
    return FL.fill_missing(df, METRICS, "fill")


def format_kpi_values(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table card values: sums truncated, means rounded to 3 places with '%' appended."""
    return kpi.format_metrics(_metrics(spark, root), SOCIAL_METRIC_SPEC)


def social_kpi_cards(spark: SparkSession, root: str, anchor=None, week_midnight: bool = False,
                     spec: dict[str, str] | None = None) -> DataFrame:
    """Week, month, quarter and year to date cards of every metric at an anchor (default: the latest metric time).

    ``spec`` says for each column whether its card is a sum, a mean or a count
    of values; by default counts are summed, shares averaged and topics counted.
    """
    df = _metrics(spark, root)
    anchor = anchor if anchor is not None else latest_time(df, "metric_ts")
    return kpi.metric_cards(df, "metric_ts", spec or {**SOCIAL_METRIC_SPEC, "topic": "count"}, anchor, week_midnight)


def significant_metrics(spark: SparkSession, root: str, interest: str = INTEREST, z: float = 1.96) -> DataFrame:
    """Per topic, each other metric's correlation with the interest metric and whether it is significant.

    Rows count where both metrics have a value. The correlation is null with
    fewer than two of them, or when one metric never changes. It is significant
    when ``|r| * sqrt(n - 2) >= z * sqrt(1 - r * r)`` and n > 2.
    """
    features = [c for c in METRICS if c != interest]
    x, y = N.clean(F.col(interest).cast("double")), N.clean(F.col("value"))
    pairs = (_metrics(spark, root).select("topic", x.alias("x"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("f"))
        .select("topic", "x", "f.*").withColumn("y", F.when(F.col("x").isNotNull(), y))
        .withColumn("x", F.when(F.col("y").isNotNull(), F.col("x"))))
    found = pairs.groupBy("topic", "feature").agg(
        F.count("y").alias("n"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    r = F.when(F.col("varies"), F.col("r"))
    strong = F.abs(r) * F.sqrt(F.col("n") - 2) >= F.lit(float(z)) * F.sqrt(F.greatest(1 - r * r, F.lit(0.0)))
    return found.select("topic", "feature", "n", F.round(r, 6).alias("correlation"),
                        F.coalesce((F.col("n") > 2) & strong, F.lit(False)).alias("significant"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.


def _clean_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _spec_sql() -> str:
    sums = [f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SUMMED_METRICS]
    means = [f"CAST(sum(CAST({_clean_sql(c)} AS DECIMAL(38,10))) AS DOUBLE) / count({_clean_sql(c)}) AS {c}"
             for c in AVERAGED_METRICS]
    return ", ".join(sums + means)


_METRIC_LIST = ", ".join(METRICS)

WEEKLY_METRICS_ROLLUP_SQL = f"""
WITH agg AS (SELECT CAST(date_trunc('week', metric_ts) AS DATE) AS period_start, {_spec_sql()}
             FROM social_metrics GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
                                            INTERVAL 7 DAY)) AS DATE) AS period_start FROM agg)
SELECT g.period_start + 6 AS period_end, g.period_start, {_METRIC_LIST}
FROM grid AS g LEFT JOIN agg USING (period_start)
"""

WEEKLY_METRICS_ROLLUP_BY_TOPIC_SQL = f"""
WITH agg AS (SELECT topic, CAST(date_trunc('week', metric_ts) AS DATE) AS period_start, {_spec_sql()}
             FROM social_metrics GROUP BY 1, 2),
grid AS (SELECT topic, CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
                                                   INTERVAL 7 DAY)) AS DATE) AS period_start FROM agg GROUP BY topic)
SELECT g.topic, g.period_start + 6 AS period_end, g.period_start, {_METRIC_LIST}
FROM grid AS g LEFT JOIN agg USING (topic, period_start)
"""

MONTHLY_MENTION_RATIOS_SQL = """
WITH agg AS (SELECT CAST(date_trunc('month', metric_ts) AS DATE) AS period_start,
                    coalesce(sum(tw_mentions), 0) AS i, coalesce(sum(tw_emojis_count), 0) AS f1,
                    coalesce(sum(tw_replies_from_followers), 0) AS f2, coalesce(sum(tw_replies_from_following), 0) AS f3,
                    coalesce(sum(tw_reply_hashtags), 0) AS f4
             FROM social_metrics GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
                                            INTERVAL 1 MONTH)) AS DATE) AS period_start FROM agg),
f AS (SELECT g.period_start, coalesce(i, 0) AS i, coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2,
             coalesce(f3, 0) AS f3, coalesce(f4, 0) AS f4 FROM grid AS g LEFT JOIN agg USING (period_start))
SELECT CAST(period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end, period_start,
       CASE WHEN i = 0 THEN 0.0 WHEN f1 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f1 END AS count,
       CASE WHEN i = 0 THEN 0.0 WHEN f2 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f2 END AS followers,
       CASE WHEN i = 0 THEN 0.0 WHEN f3 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f3 END AS following,
       CASE WHEN i = 0 THEN 0.0 WHEN f4 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f4 END AS hashtags
FROM f
"""

MENTION_RATIO_CARDS_LAST_90_DAYS_SQL = """
WITH b AS (SELECT max(CAST(metric_ts AS DATE)) AS e FROM social_metrics),
s AS (SELECT coalesce(sum(tw_mentions), 0) AS i, coalesce(sum(tw_emojis_count), 0) AS f1,
             coalesce(sum(tw_replies_from_followers), 0) AS f2, coalesce(sum(tw_replies_from_following), 0) AS f3,
             coalesce(sum(tw_reply_hashtags), 0) AS f4
      FROM social_metrics, b WHERE CAST(metric_ts AS DATE) BETWEEN b.e - 89 AND b.e)
SELECT feature, CASE WHEN i = 0 THEN 0.0 WHEN f = 0 THEN NULL ELSE round(CAST(i AS DOUBLE) / f, 3) END AS ratio, title
FROM s, (SELECT 'tw_emojis_count' AS feature, 1 AS n, 'mentionss per count' AS title
         UNION ALL SELECT 'tw_replies_from_followers', 2, 'mentionss per followers'
         UNION ALL SELECT 'tw_replies_from_following', 3, 'mentionss per following'
         UNION ALL SELECT 'tw_reply_hashtags', 4, 'mentionss per hashtags') AS v,
     LATERAL (SELECT CASE v.n WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 ELSE f4 END AS f)
"""

RESAMPLE_METRICS_3H_SQL = f"""
WITH o AS (SELECT date_trunc('day', min(metric_ts)) AS origin FROM social_metrics),
agg AS (SELECT date_diff('microsecond', o.origin, metric_ts) // 10800000000 AS k, {_spec_sql()}
        FROM social_metrics, o GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM agg)
SELECT o.origin + to_seconds(g.k * 10800) AS bucket_start, {_METRIC_LIST}
FROM grid AS g LEFT JOIN agg USING (k), o
"""

FILLED_METRICS_SQL = "SELECT metric_ts, topic, " + ", ".join(
    [f"coalesce({c}, 0) AS {c}" for c in SUMMED_METRICS]
    + [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in AVERAGED_METRICS]
) + " FROM social_metrics"

METRIC_CARD_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS metric, CAST(trunc(sum({c})) AS DOUBLE) AS value, "
     f"CAST(CAST(trunc(sum({c})) AS BIGINT) AS VARCHAR) AS label FROM social_metrics" for c in SUMMED_METRICS]
    + [f"SELECT '{c}' AS metric, round(avg({_clean_sql(c)}), 3) AS value, "
       f"CAST(round(avg({_clean_sql(c)}), 3) AS VARCHAR) || '%' AS label FROM social_metrics" for c in AVERAGED_METRICS]
)

SOCIAL_METRIC_CARDS_SQL = """
WITH anchor AS (SELECT max(metric_ts) AS a FROM social_metrics),
periods AS (SELECT v.period, CASE WHEN v.period = 'week' THEN a - to_days(CAST(isodow(a) - 1 AS INTEGER))
                                  ELSE date_trunc(v.period, a) END AS period_start
            FROM (VALUES ('week'), ('month'), ('quarter'), ('year')) AS v(period), anchor),
kept AS (SELECT DISTINCT * FROM social_metrics)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS metric, period, period_start, {value} AS value "
    "FROM periods LEFT JOIN kept ON metric_ts >= period_start GROUP BY ALL"
    for c, value in [(c, f"coalesce(trunc(CAST(sum({c}) AS DOUBLE)), 0)") for c in SUMMED_METRICS]
    + [(c, f"round(avg({_clean_sql(c)}), 3)") for c in AVERAGED_METRICS] + [("topic", "CAST(count(topic) AS DOUBLE)")])

METRICS_MOVING_WITH_MENTIONS_SQL = "WITH found AS (" + " UNION ALL ".join(
    f"SELECT topic, '{c}' AS feature, count(y) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r "
    f"FROM (SELECT topic, CASE WHEN {_clean_sql(c)} IS NOT NULL THEN CAST(tw_mentions AS DOUBLE) END AS x, "
    f"CASE WHEN tw_mentions IS NOT NULL THEN CAST({_clean_sql(c)} AS DOUBLE) END AS y FROM social_metrics) GROUP BY topic"
    for c in METRICS if c != INTEREST) + """)
SELECT topic, feature, n, round(r, 6) AS correlation,
       coalesce(n > 2 AND abs(r) * sqrt(greatest(n - 2, 0)) >= 1.96 * sqrt(greatest(1 - r * r, 0)), FALSE) AS significant
FROM found
"""

MONTHLY_MENTION_RATIOS_BY_TOPIC_SQL = """
WITH agg AS (SELECT topic, CAST(date_trunc('month', metric_ts) AS DATE) AS period_start,
                    coalesce(sum(tw_mentions), 0) AS i, coalesce(sum(tw_emojis_count), 0) AS f1,
                    coalesce(sum(tw_replies_from_followers), 0) AS f2, coalesce(sum(tw_replies_from_following), 0) AS f3,
                    coalesce(sum(tw_reply_hashtags), 0) AS f4
             FROM social_metrics GROUP BY 1, 2),
grid AS (SELECT topic, CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
                                                   INTERVAL 1 MONTH)) AS DATE) AS period_start FROM agg GROUP BY topic),
f AS (SELECT g.topic, g.period_start, coalesce(i, 0) AS i, coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2,
             coalesce(f3, 0) AS f3, coalesce(f4, 0) AS f4 FROM grid AS g LEFT JOIN agg USING (topic, period_start))
SELECT topic, CAST(period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end, period_start,
       CASE WHEN i = 0 THEN 0.0 WHEN f1 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f1 END AS count,
       CASE WHEN i = 0 THEN 0.0 WHEN f2 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f2 END AS followers,
       CASE WHEN i = 0 THEN 0.0 WHEN f3 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f3 END AS following,
       CASE WHEN i = 0 THEN 0.0 WHEN f4 = 0 THEN NULL ELSE CAST(i AS DOUBLE) / f4 END AS hashtags
FROM f
"""
