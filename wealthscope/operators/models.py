"""Learned views of the customer base with Spark MLlib: segments, churn
probability, lifetime value and campaign return.

Training and scoring run as distributed MLlib jobs over the feature table; only
model parameters (a dozen centres, a coefficient vector) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.operators import relational as R

SEGMENT_MEASURES = (
    "recency_days",
    "frequency_score",
    "monetary_score",
    "engagement_score",
    "total_assets",
    "investment_product_diversity",
)


def standardise(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Each column to mean 0 and sample deviation 1 over ``df``; a constant column becomes 0.
    Means and deviations are one aggregate row attached to every row."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    )
    out = R.attach_scalars(df, stats)
    z = {
        f"{prefix}{c}": F.when(
            F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}")
        ).otherwise(F.lit(0.0))
        for c in cols
    }
    return out.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def customer_segments(
    features: DataFrame, k: int = 12, measures: Sequence[str] = SEGMENT_MEASURES, runs: int = 10, seed: int = 7
) -> DataFrame:
    """K-means segments on standardised scores: (customer_id, segment, distance).

    Ten k-means|| starts run on the standardised vectors (written once to the
    checkpoint folder, since every Lloyd step is a pass over them) and the
    lowest-cost model is kept; iterations run until no centre moves by more than
    rounding, so every centre is the mean of its members and every customer sits at
    a nearest centre.
    """
    rows = features
    for c in measures:
        rows = rows.where(F.col(c).isNotNull())
    zcols = [f"z_{c}" for c in measures]
    data = VectorAssembler(inputCols=zcols, outputCol="features").transform(
        standardise(rows.select("customer_id", *measures), measures)
    ).checkpoint(eager=True)
    best = None
    for i in range(runs):
        model = KMeans(k=k, maxIter=_MOST_ROUNDS, tol=_ROUNDING, seed=seed + i, featuresCol="features", predictionCol="segment").fit(data)
        if model.summary.numIter >= _MOST_ROUNDS:
            raise RuntimeError(f"k-means did not settle within {_MOST_ROUNDS} rounds")
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    scored = model.transform(data).withColumn("_c", centre[F.col("segment")])
    sq = None
    for j, z in enumerate(zcols):
        term = F.pow(F.col(z) - F.col("_c")[j], 2)
        sq = term if sq is None else sq + term
    return scored.select("customer_id", F.col("segment").cast("int"), F.sqrt(sq).alias("distance"))


_MOST_ROUNDS = 500
#: Executors' sums arrive in any order, so the last digits of a centre never settle.  One
#: customer who changes segment moves a centre by more than this, up to some 100 million members.
_ROUNDING = 1e-9

CHURN_FEATURES = (
    "recency_days",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "engagement_score",
    "customer_value_score",
    "churn_risk_score",
    "is_at_risk",
    "diversification_score",
    "investment_product_diversity",
    "app_login_count",
    "investment_monthly_count",
    "is_active_app",
    "is_active_investor",
    "is_active_consumer",
    "income_score",
    "lifecycle_score",
    "days_as_customer",
    "age",
    "asset_concentration",
)
CHURN_MONEY = ("total_assets", "deposit_balance", "financial_balance", "fund_balance", "insurance_balance", "credit_card_monthly_expense", "monthly_income")


def _signed_log(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def churn_inputs(features: DataFrame) -> DataFrame:
    """Model inputs: scores as they are, money on a signed log scale, nulls as 0
    with a missing-value indicator per column, and a has-behaviour flag."""
    cols: dict[str, Column] = {}
    for c in CHURN_FEATURES:
        cols[f"x_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"m_{c}"] = F.col(c).isNull().cast("double")
    for c in CHURN_MONEY:
        cols[f"x_{c}"] = F.coalesce(_signed_log(c), F.lit(0.0))
        cols[f"m_{c}"] = F.col(c).isNull().cast("double")
    cols["x_has_behavior"] = F.col("customer_tier").isNotNull().cast("double")
    return features.withColumns(cols)


def fit_churn_model(labelled: DataFrame, reg: float = 0.01):
    """Logistic regression on standardised inputs; ``labelled`` has the inputs and ``churned``."""
    inputs = [c for c in labelled.columns if c.startswith(("x_", "m_"))]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_vec", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_vec", labelCol="churned", regParam=reg, maxIter=200),
        ]
    )
    return pipe.fit(labelled.withColumn("churned", F.col("churned").cast("double")))


def churn_probability(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of leaving, learned from observed outcomes, for every feature row."""
    prepared = churn_inputs(features)
    lab = labels.select(F.btrim("customer_id", F.lit(" ")).alias("customer_id"), "churned").where(F.col("churned").isNotNull())
    model = fit_churn_model(prepared.join(lab, "customer_id", "inner"))
    scored = model.transform(prepared)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def lifetime_value(
    features: DataFrame,
    orders: DataFrame,
    as_of: dt.date = C.DEFAULT_AS_OF,
) -> DataFrame:
    """Annual value and lifetime value per customer.

    Annual value is the net purchase amount (all orders but cancelled ones, refunds negative) over the
    twelve months to the as-of date.  Yearly retention is ``1 - churn_risk / 100``
    (risk scores are 20 to 80); the expected remaining life is ``1 / (1 - retention)``
    years, and lifetime value is annual value times that life.  Customers
    without behaviour take the portfolio's mean risk.
    """
    day = F.lit(as_of).cast("date")
    start = F.add_months(day, -12).cast("timestamp")
    until = F.date_add(day, 1).cast("timestamp")
    spend = (
        orders.withColumn("customer_id", F.btrim("customer_id", F.lit(" ")))
        .dropDuplicates(["order_id"])
        .where((F.col("order_ts") >= start) & (F.col("order_ts") < until) & (~F.col("status").eqNullSafe("cancelled")))
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("annual_value"))
    )
    mean_risk = features.agg(F.avg("churn_risk_score").alias("_mean_risk"))
    joined = R.attach_scalars(features.select("customer_id", "months_as_customer", "churn_risk_score"), mean_risk)
    joined = joined.join(spend, "customer_id", "left")
    risk = F.coalesce(F.col("churn_risk_score").cast("double"), F.col("_mean_risk"), F.lit(50.0)) / 100.0
    life = F.lit(1.0) / risk
    return joined.select(
        "customer_id",
        (F.col("months_as_customer") / 12.0).alias("tenure_years"),
        F.coalesce(F.col("annual_value"), F.lit(0.0)).alias("annual_value"),
        (F.lit(1.0) - risk).alias("yearly_retention"),
        life.alias("expected_years"),
        (F.coalesce(F.col("annual_value"), F.lit(0.0)) * life).alias("lifetime_value"),
    )


def segment_profiles(segments: DataFrame, features: DataFrame, measures: Sequence[str] = SEGMENT_MEASURES) -> DataFrame:
    """Each segment in business terms: size, share of segmented customers, mean of
    each measure in its own units, and the VIP and at-risk shares (percent)."""
    joined = segments.select("customer_id", "segment").join(
        features.select("customer_id", "customer_tier", "is_at_risk", *measures), "customer_id"
    )
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in measures],
        (F.count_if(F.col("customer_tier") == C.TIER_VIP) / F.count(F.lit(1)) * 100.0).alias("vip_percent"),
        (F.count_if(F.col("is_at_risk") == 1) / F.count(F.lit(1)) * 100.0).alias("at_risk_percent"),
    )
    total = per.agg(F.sum("customers").alias("_total"))
    return R.attach_scalars(per, total).withColumn("share", F.col("customers") / F.col("_total") * 100.0).drop("_total")
