"""Which customers stop buying: a classifier learnt from earlier purchases, saved, and loaded to score."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, lit_date
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import DEFAULT_AS_OF
from ledgerlake.session import cut_lineage, new_work_path
from ledgerlake.sources.tables import Lake

#: Months without a purchase after which a customer counts as lost.
MONTHS = 3
PREDICTORS = ["months_since_last", "months_since_first", "share_3", "share_6", "share_12", "log_qty", "log_lines"]
#: Customers that it takes for the predictors to count for more than the share of all who leave.
PRIOR = 500
#: No customer is certain to leave or stay.
LEAST = 0.005


def purchase_months(sales_lines: DataFrame) -> DataFrame:
    """customer_no, month_date, qty and lines of every month with a purchase; walk-in and unknown customers left out."""
    number = st.customer_number("customer_code")
    return (sales_lines.where("qty > 0").select(number.alias("customer_no"), "month_date", "qty").where("customer_no <> 0 AND month_date IS NOT NULL")
            .groupBy("customer_no", "month_date").agg(F.sum("qty").cast("double").alias("qty"), F.count("*").alias("lines")))


def predictors(months: DataFrame, date) -> DataFrame:
    """One row per customer with a purchase before ``date``, described by these purchases alone."""
    d = lit_date(as_date(date))
    ago = F.months_between(d, "month_date")  # 1: the month before

    def share(window: int):
        """Months with a purchase among the last ones, or among those since the first purchase if that is later."""
        since = F.greatest(F.lit(1.0), F.least(F.lit(float(window)), F.max(ago)))
        return F.count_if(ago <= window) / since

    return months.where(F.col("month_date") < d).groupBy("customer_no").agg(
        F.max("month_date").alias("last_purchase_month"), F.min(ago).alias("months_since_last"), F.max(ago).alias("months_since_first"),
        *[share(n).alias(f"share_{n}") for n in (3, 6, 12)], F.log1p(F.sum("qty")).alias("log_qty"), F.log1p(F.sum("lines")).alias("log_lines"))


def with_label(rows: DataFrame, months: DataFrame, date) -> DataFrame:
    """``rows`` with label 1.0 for customers without a purchase in the three months from ``date`` on."""
    d = lit_date(as_date(date))
    stayed = months.where((F.col("month_date") >= d) & (F.col("month_date") < F.add_months(d, MONTHS))).select("customer_no", F.lit(0.0).alias("label")).distinct()
    return rows.join(stayed, "customer_no", "left").fillna(1.0, ["label"])


def train_churn(months: DataFrame, as_of, path: str) -> str:
    """Learn from the state three months before ``as_of``, with what happened since as the label; save the model."""
    cut = F.add_months(lit_date(as_date(as_of)), -MONTHS)
    start = months.sparkSession.range(1).select(cut).first()[0]
    known = months.where(F.col("month_date") < lit_date(as_date(as_of)))
    training = cut_lineage(with_label(predictors(known, start), known, start))
    stages = [VectorAssembler(inputCols=PREDICTORS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(regParam=PRIOR / max(1, training.count()), maxIter=50)]
    Pipeline(stages=stages).fit(training).write().save(path)
    return path


def score_churn(months: DataFrame, as_of, path: str) -> DataFrame:
    """Risk of every customer known at ``as_of``, by the saved model."""
    risk = vector_to_array("probability")[1]
    scored = PipelineModel.load(path).transform(predictors(months, as_of))
    return scored.select("customer_no", "last_purchase_month", F.least(F.greatest(risk, F.lit(LEAST)), F.lit(1 - LEAST)).alias("churn_probability"))


def build_churn_risk_scores(spark, data_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Train on the past and score every customer; ``path`` keeps the model."""
    lake = Lake(spark, data_dir)
    months = purchase_months(st.stg_sales_lines(lake.sales_snapshot, st.load_code_maps(lake.code_maps)))
    return score_churn(months, as_of, train_churn(months, as_of, path or new_work_path(spark, "churn_model")))
