"""Declared schemas of the six input tables.

Dates arrive as ``yyyy-MM-dd`` text and stay text: several rules compare
them as stored, and malformed values must survive to be reported. Reading
with a declared schema also stops partition discovery from turning a
``report_dt=`` folder into a date column.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PORTFOLIO = _schema(
    ("report_dt", StringType()),
    ("agr_cred_id", LongType()),
    ("inn", StringType()),
    ("cred_type", StringType()),
    ("product", StringType()),
    ("currency", StringType()),
    ("default_reason", StringType()),
    ("generation", StringType()),
    ("signed_dt", StringType()),
    ("issue_dt", StringType()),
    ("eks_src_id", LongType()),
    ("cur_default", IntegerType()),
    ("default_in_1y_flag", IntegerType()),
    ("default_in_1y_dt", StringType()),
    ("delinq_days", IntegerType()),
    ("cl_cur_max_delinq", IntegerType()),
    ("debt_due_rub", MONEY),
    ("debt_ovr_rub", MONEY),
    ("intrst_due_bal_rub", MONEY),
    ("intrst_ovr_bal_rub", MONEY),
    ("off_balance_at_report_dt", MONEY),
    ("balance_at_report_dt", MONEY),
    ("unused_limit_rub", MONEY),
    ("pd_ttc", DoubleType()),
    ("pd_pit", DoubleType()),
    ("pd_rwa", DoubleType()),
    ("lgd_act", DoubleType()),
    ("lgd_indefault_act", DoubleType()),
    ("lgd_monitoring_longrun", DoubleType()),
    ("lgd_monitoring_downturn", DoubleType()),
    ("lgd_indefault_longrun", DoubleType()),
    ("lgd_indefault_downturn", DoubleType()),
    ("ccf_act", DoubleType()),
    ("ccf_longrun", DoubleType()),
    ("ccf_downturn", DoubleType()),
    ("rating_ttc", IntegerType()),
    ("rating_pit", IntegerType()),
    ("disc_rate", DoubleType()),
    ("cash_flow", DoubleType()),
    ("cash_flow_disc", DoubleType()),
    ("restruct_dt", StringType()),
    ("sell_dt", StringType()),
    ("writeoff_dt", StringType()),
    ("TABLE_SIGNATURE", StringType()),
)

ISSUES = _schema(
    ("agr_cred_id", LongType()),
    ("generation", StringType()),
    ("signed_dt", StringType()),
    ("cred_type", StringType()),
    ("debt_due_rub", MONEY),
    ("debt_ovr_rub", MONEY),
    ("unused_limit_rub", MONEY),
    ("cur_default", IntegerType()),
)

RESTRUCT = _schema(
    ("id", LongType()),
    ("default_in_dt", StringType()),
)

APPLICATIONS = _schema(
    ("req_id", LongType()),
    ("TotalValue", MONEY),
    ("req_date", StringType()),
    ("inn", StringType()),
)

PRODUCT_CATEGORY = _schema(
    ("Product", StringType()),
    ("Category", StringType()),
)

TABLES = {
    "portfolio": PORTFOLIO,
    "portfolio_prev": PORTFOLIO,
    "issues": ISSUES,
    "restruct": RESTRUCT,
    "applications": APPLICATIONS,
    "product_category": PRODUCT_CATEGORY,
}
