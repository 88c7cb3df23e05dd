"""Row-level measures and flags of the loan panel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category of a product -> the integer code used in vintage and hazard marts;
# a missing category gets code 11.
CATEGORY_CODES = {
    "1221+прочее": 1,
    "Карта": 2,
    "Оборотный": 3,
    "Инвестиционный": 4,
    "DEGL": 5,
    "Овердрафт": 6,
    "Риск на актив": 7,
    "Гарантия": 8,
    "ФЛ": 9,
    "КСБ": 10,
}
MISSING_CATEGORY_CODE = 11

# Product type codes of cred_type.
GUARANTEE = "Г"
TERM_LOAN = "РК"
REVOLVING_LINE = "ВКЛ"
NON_REVOLVING_LINE = "НКЛ"
OVERDRAFT = "ОВ"


def category_code(category: Column, missing_code: int | None = None) -> Column:
    """Code of a category text; unknown text gives NULL, NULL gives ``missing_code``."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_CODES.items() for x in kv])
    code = mapping[category]
    if missing_code is None:
        return code.cast("int")
    return F.when(category.isNull(), F.lit(missing_code)).otherwise(code).cast("int")


def principal() -> Column:
    """Due plus overdue principal; NULL when either term is NULL."""
    return F.col("debt_due_rub") + F.col("debt_ovr_rub")


def four_term_balance() -> Column:
    """Due and overdue principal and interest; NULL when any term is NULL."""
    return (F.col("debt_due_rub") + F.col("debt_ovr_rub")
            + F.col("intrst_due_bal_rub") + F.col("intrst_ovr_bal_rub"))


def exposure() -> Column:
    """On- plus off-balance exposure with NULL terms taken as 0."""
    return (F.coalesce(F.col("balance_at_report_dt"), F.lit(0))
            + F.coalesce(F.col("off_balance_at_report_dt"), F.lit(0)))


def drawn_and_undrawn() -> Column:
    """Overdue + due principal + undrawn limit; NULL when a term is NULL."""
    return F.col("debt_ovr_rub") + F.col("debt_due_rub") + F.col("unused_limit_rub")


def is_sole_trader(inn: Column | None = None) -> Column:
    """1 when the taxpayer id has 12 characters (sole trader), else 0."""
    inn = F.col("inn") if inn is None else inn
    return F.when(F.length(inn) == 12, 1).otherwise(0)


def dpd_flag(threshold: int) -> Column:
    """1 when days past due exceed ``threshold``, else 0 (NULL counts as 0)."""
    return F.when(F.col("delinq_days") > threshold, 1).otherwise(0)


def dpd_bucket() -> Column:
    """Delinquency bucket: '0', '1-30', '31-60', '61-90', '91+' or 'unknown'."""
    dd = F.col("delinq_days")
    return (F.when(dd.isNull(), "unknown")
            .when(dd <= 0, "0")
            .when(dd <= 30, "1-30")
            .when(dd <= 60, "31-60")
            .when(dd <= 90, "61-90")
            .otherwise("91+"))


def to_double_sum(c: Column) -> Column:
    """Exact (decimal) sum, then converted to double."""
    return F.sum(c).cast("double")
