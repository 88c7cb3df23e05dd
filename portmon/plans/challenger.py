"""A one-year default model learnt from the panel, to hold the published PD against."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m

#: Months until an outcome is known; also the time between the last month learnt from and the first one scored.
OUTCOME_MONTHS = 12
PRODUCT_TYPES = (m.TERM_LOAN, m.REVOLVING_LINE, m.NON_REVOLVING_LINE, m.OVERDRAFT)


def _features() -> dict[str, Column]:
    """What was known of a loan at its report date; neither its PD nor its rating."""
    amount = lambda name: F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
    total = amount("balance_at_report_dt") + amount("unused_limit_rub")
    age = dt.months_between(dt.iso_date("report_dt"), dt.iso_date("signed_dt"))
    return {"overdue": F.signum(amount("delinq_days")), "days_overdue": F.log1p(amount("delinq_days")), "worst_overdue": F.log1p(amount("cl_cur_max_delinq")),
            "overdue_debt": F.log1p(amount("debt_ovr_rub")), "size": F.log1p(total), "drawn": F.coalesce(F.try_divide(amount("balance_at_report_dt"), total), F.lit(0.0)),
            "age": F.log1p(F.greatest(F.coalesce(age, F.lit(0.0)), F.lit(0.0))), "sole_trader": F.coalesce(m.is_sole_trader(), F.lit(0)).cast("double"),
            **{f"type_{i}": F.coalesce(F.col("cred_type") == x, F.lit(False)).cast("double") for i, x in enumerate(PRODUCT_TYPES)}}


def challenger_pd(portfolio: DataFrame, regularisation: float = 1e-4) -> DataFrame:
    """Default probabilities of performing loans in later months, from a logistic model of earlier ones.

    The model learns from months whose outcomes were complete a year before the
    latest outcomes are; months from a year after those on are scored, so it knows
    nothing that a forecast made then could not know. Returns ``report_dt``,
    ``agr_cred_id``, ``challenger_pd``, ``pd_pit`` and ``default_in_1y_flag`` for each
    scored row; the probability is NULL without earlier defaults to learn from.
    """
    features = _features()
    rows = (portfolio.where((F.col("cur_default") == 0) & dt.is_iso_date("report_dt"))
            .select("report_dt", "agr_cred_id", "pd_pit", "default_in_1y_flag", dt.month_index(dt.iso_date("report_dt")).alias("month"),
                    *[value.alias(name) for name, value in features.items()]))
    latest = rows.agg(F.max("month")).first()[0] or 0
    last_learnt = latest - 2 * OUTCOME_MONTHS
    later = rows.where(F.col("month") >= last_learnt + OUTCOME_MONTHS)
    known = rows.where((F.col("month") <= last_learnt) & F.col("default_in_1y_flag").isin(0, 1))
    if known.select("default_in_1y_flag").distinct().count() < 2:
        return later.select("report_dt", "agr_cred_id", F.lit(None).cast("double").alias("challenger_pd"), "pd_pit", "default_in_1y_flag")
    vectors = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(labelCol="default_in_1y_flag", regParam=regularisation).fit(vectors.transform(known))
    return model.transform(vectors.transform(later)).select(
        "report_dt", "agr_cred_id", vector_to_array("probability")[1].alias("challenger_pd"), "pd_pit", "default_in_1y_flag")
