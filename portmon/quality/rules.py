"""Catalogue of the panel data-quality rules.

Each rule is data: an id, a title, a sentence that receives the measured
value, a class that decides how it is evaluated, a colour policy and the
columns it needs. Row rules carry a predicate; the runner counts the rows
where it is true (NULL comparisons are not true), fusing all row rules into
one aggregate over one scan.

Seven range rules are kept exactly as they are published (``x < 0 and x > 1``,
which can never be true) so that their results stay comparable over time;
their intended forms are available as ``<id>_fixed``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from portmon.functions.measures import NON_REVOLVING_LINE, OVERDRAFT, REVOLVING_LINE, TERM_LOAN

ROW = "row"                  # count of rows where a predicate holds
DUPLICATE_KEYS = "duplicate_keys"
GROUP_COUNT = "group_count"  # groups with too many values
LAG = "lag"                  # compares a row with the loan's previous row
DEFAULT_PAIRS = "default_pairs"
FLAG_WITHOUT_DEFAULT = "flag_without_default"
FRESHNESS = "freshness"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    family: str
    kind: str
    severity: str            # "red", "yellow" or "threshold"
    name: str
    text: str                # sentence with "{value}"
    columns: tuple[str, ...]
    predicate: Callable[[], Column] | None = None


def c(name: str) -> Column:
    return F.col(name)


def d() -> Column:
    return F.col("cur_default")


def _null_when_performing_set_when_defaulted(col: str) -> Column:
    return (c(col).isNull() & (d() == 0)) | (c(col).isNotNull() & (d() == 1))


def _null_when_defaulted_set_when_performing(col: str) -> Column:
    return (c(col).isNull() & (d() == 1)) | (c(col).isNotNull() & (d() == 0))


def _default_consistent(col: str, default_value: float) -> Column:
    return ((c(col) == default_value) & (d() == 0)) | ((c(col) != default_value) & (d() == 1))


def _as_written_range(col: str, low: float = 0.0, high: float = 1.0) -> Column:
    return (c(col) < low) & (c(col) > high)


def _range(col: str, low: float = 0.0, high: float = 1.0) -> Column:
    return (c(col) < low) | (c(col) > high)


def _row(rule_id, family, name, text, columns, predicate, severity="red") -> Rule:
    return Rule(rule_id, family, ROW, severity, name, text, tuple(columns), predicate)


DELINQUENCY = "delinquency_default"
PD_RATING = "pd_rating"
LGD_REALISED = "lgd_realised"
LGD_MODEL = "lgd_model"
CCF = "ccf"
COMPLETENESS = "completeness"
DATES_BALANCES_CASH = "dates_balances_cash"
KEYS = "keys"
HISTORY = "history"
FRESH = "freshness"

LINES_AND_OVERDRAFTS = [REVOLVING_LINE, OVERDRAFT]
NON_REVOLVING_AND_OVERDRAFTS = [NON_REVOLVING_LINE, OVERDRAFT]

PORTFOLIO_RULES: tuple[Rule, ...] = (
    _row("qt1", DELINQUENCY, "Performing but 90+ days past due",
         "Performing rows with more than 90 days past due: {value}",
         ["cur_default", "delinq_days"], lambda: (d() == 0) & (c("delinq_days") > 90)),
    _row("qt2", DELINQUENCY, "Default without reason",
         "Defaulted rows with an empty default reason: {value}",
         ["cur_default", "default_reason"], lambda: (d() == 1) & (F.length("default_reason") == 0)),
    Rule("qt3", HISTORY, DEFAULT_PAIRS, "red", "Missed one-year default flag",
         "Performing observations with a default of the loan within 12 months but a zero one-year flag: {value}",
         ("agr_cred_id", "report_dt", "cur_default", "default_in_1y_flag")),
    _row("qt4", DELINQUENCY, "Performing client 90+ days past due",
         "Performing rows whose client is more than 90 days past due: {value}",
         ["cur_default", "cl_cur_max_delinq"], lambda: (d() == 0) & (c("cl_cur_max_delinq") > 90)),
    Rule("qt5", KEYS, DUPLICATE_KEYS, "red", "Duplicate panel keys",
         "Keys (report date, loan) occurring more than once: {value}", ("report_dt", "agr_cred_id")),
    _row("qt6", PD_RATING, "PD out of range", "Rows with TTC or PIT PD outside [0, 1]: {value}",
         ["pd_ttc", "pd_pit"],
         lambda: (c("pd_ttc") > 1) | (c("pd_ttc") < 0) | (c("pd_pit") < 0) | (c("pd_pit") > 1)),
    _row("qt7", PD_RATING, "PD disagrees with default", "Rows whose PD of 1 disagrees with the default flag: {value}",
         ["pd_ttc", "pd_pit", "cur_default"],
         lambda: (((c("pd_ttc") == 1) | (c("pd_pit") == 1)) & (d() == 0))
         | (((c("pd_ttc") != 1) | (c("pd_pit") != 1)) & (d() == 1))),
    Rule("qt8", HISTORY, GROUP_COUNT, "yellow", "Too many realised LGD values",
         "Loans with more than 12 realised LGD values for one default date: {value}",
         ("agr_cred_id", "default_in_1y_dt", "lgd_act")),
    _row("qt9", LGD_REALISED, "Realised LGD missing", "Rows with a one-year default date but no realised LGD: {value}",
         ["lgd_act", "default_in_1y_dt"], lambda: c("lgd_act").isNull() & c("default_in_1y_dt").isNotNull(),
         severity="yellow"),
    _row("qt10", LGD_REALISED, "Realised LGD on defaulted row", "Defaulted rows with a realised LGD: {value}",
         ["lgd_act", "cur_default"], lambda: c("lgd_act").isNotNull() & (d() == 1)),
    _row("qt11", LGD_REALISED, "Realised LGD out of range", "Rows with realised LGD out of range: {value}",
         ["lgd_act"], lambda: _as_written_range("lgd_act")),
    _row("qt12", LGD_REALISED, "In-default LGD out of range", "Rows with realised in-default LGD out of range: {value}",
         ["lgd_indefault_act"], lambda: _as_written_range("lgd_indefault_act")),
    _row("qt13", LGD_REALISED, "In-default LGD disagrees with default",
         "Rows whose realised in-default LGD presence disagrees with the default flag: {value}",
         ["lgd_indefault_act", "cur_default"], lambda: _null_when_defaulted_set_when_performing("lgd_indefault_act")),
    Rule("qt14", HISTORY, GROUP_COUNT, "yellow", "Too many realised CCF values",
         "Loans with more than 12 realised CCF values for one default date: {value}",
         ("agr_cred_id", "default_in_1y_dt", "ccf_act")),
    _row("qt15", CCF, "Realised CCF missing",
         "Credit lines and overdrafts with a one-year default date but no realised CCF: {value}",
         ["ccf_act", "default_in_1y_dt", "cred_type"],
         lambda: c("ccf_act").isNull() & c("default_in_1y_dt").isNotNull()
         & c("cred_type").isin(NON_REVOLVING_AND_OVERDRAFTS), severity="yellow"),
    _row("qt16", CCF, "Realised CCF on defaulted row", "Defaulted rows with a realised CCF: {value}",
         ["ccf_act", "cur_default"], lambda: c("ccf_act").isNotNull() & (d() == 1)),
    _row("qt17", LGD_MODEL, "Long-run LGD out of range", "Rows with long-run monitoring LGD out of range: {value}",
         ["lgd_monitoring_longrun"], lambda: _as_written_range("lgd_monitoring_longrun")),
    _row("qt18", LGD_MODEL, "Long-run LGD disagrees with default",
         "Rows whose long-run monitoring LGD presence disagrees with the default flag: {value}",
         ["lgd_monitoring_longrun", "cur_default"],
         lambda: _null_when_performing_set_when_defaulted("lgd_monitoring_longrun")),
    _row("qt19", LGD_MODEL, "Downturn LGD out of range", "Rows with downturn monitoring LGD out of range: {value}",
         ["lgd_monitoring_downturn"], lambda: _as_written_range("lgd_monitoring_downturn")),
    _row("qt20", LGD_MODEL, "Downturn LGD disagrees with default",
         "Rows whose downturn monitoring LGD presence disagrees with the default flag: {value}",
         ["lgd_monitoring_downturn", "cur_default"],
         lambda: _null_when_performing_set_when_defaulted("lgd_monitoring_downturn")),
    _row("qt21", LGD_MODEL, "Downturn LGD below long-run", "Rows with downturn LGD below long-run LGD: {value}",
         ["lgd_monitoring_downturn", "lgd_monitoring_longrun"],
         lambda: c("lgd_monitoring_downturn") < c("lgd_monitoring_longrun")),
    _row("qt22", LGD_MODEL, "In-default long-run LGD disagrees with default",
         "Rows whose in-default long-run LGD presence disagrees with the default flag: {value}",
         ["lgd_indefault_longrun", "cur_default"],
         lambda: _null_when_defaulted_set_when_performing("lgd_indefault_longrun")),
    _row("qt23", LGD_MODEL, "In-default downturn LGD out of range",
         "Rows with in-default downturn LGD out of range: {value}",
         ["lgd_indefault_downturn"], lambda: _as_written_range("lgd_indefault_downturn")),
    _row("qt24", LGD_MODEL, "In-default downturn LGD disagrees with default",
         "Rows whose in-default downturn LGD presence disagrees with the default flag: {value}",
         ["lgd_indefault_downturn", "cur_default"],
         lambda: _null_when_defaulted_set_when_performing("lgd_indefault_downturn")),
    _row("qt25", LGD_MODEL, "In-default downturn LGD below long-run",
         "Rows with in-default downturn LGD below in-default long-run LGD: {value}",
         ["lgd_indefault_downturn", "lgd_indefault_longrun"],
         lambda: c("lgd_indefault_downturn") < c("lgd_indefault_longrun")),
    _row("qt26", CCF, "Long-run CCF out of range", "Rows with long-run CCF out of range: {value}",
         ["ccf_longrun"], lambda: _as_written_range("ccf_longrun")),
    _row("qt27", CCF, "Long-run CCF disagrees with default",
         "Revolving lines and overdrafts whose long-run CCF presence disagrees with the default flag: {value}",
         ["ccf_longrun", "cur_default", "cred_type"],
         lambda: _null_when_performing_set_when_defaulted("ccf_longrun") & c("cred_type").isin(LINES_AND_OVERDRAFTS)),
    _row("qt28", DELINQUENCY, "Overdue debt without delinquency",
         "Rows with overdue principal but zero days past due: {value}",
         ["debt_ovr_rub", "delinq_days"], lambda: (c("debt_ovr_rub") > 0) & (c("delinq_days") == 0),
         severity="threshold"),
    _row("qt29", CCF, "Downturn CCF disagrees with default",
         "Revolving lines and overdrafts whose downturn CCF presence disagrees with the default flag: {value}",
         ["ccf_downturn", "cur_default", "cred_type"],
         lambda: _null_when_performing_set_when_defaulted("ccf_downturn") & c("cred_type").isin(LINES_AND_OVERDRAFTS)),
    _row("qt30", CCF, "Downturn CCF below long-run", "Rows with downturn CCF below long-run CCF: {value}",
         ["ccf_downturn", "ccf_longrun"], lambda: c("ccf_downturn") < c("ccf_longrun")),
    _row("qt31", COMPLETENESS, "Product missing", "Rows without product: {value}",
         ["product"], lambda: c("product").isNull()),
    _row("qt32", COMPLETENESS, "Product type missing", "Rows without product type: {value}",
         ["cred_type"], lambda: c("cred_type").isNull()),
    _row("qt33", DATES_BALANCES_CASH, "Off-balance on term loan", "Term loans with off-balance exposure: {value}",
         ["off_balance_at_report_dt", "cred_type"],
         lambda: (c("off_balance_at_report_dt") > 0) & (c("cred_type") == TERM_LOAN)),
    _row("qt34", DATES_BALANCES_CASH, "Negative off-balance", "Rows with negative off-balance exposure: {value}",
         ["off_balance_at_report_dt"], lambda: c("off_balance_at_report_dt") < 0),
    _row("qt35", COMPLETENESS, "Report date missing", "Rows without report date: {value}",
         ["report_dt"], lambda: c("report_dt").isNull()),
    _row("qt37", COMPLETENESS, "Loan id missing", "Rows without loan id: {value}",
         ["agr_cred_id"], lambda: c("agr_cred_id").isNull()),
    _row("qt38", COMPLETENESS, "Taxpayer id missing", "Rows without client taxpayer id: {value}",
         ["inn"], lambda: c("inn").isNull()),
    _row("qt39", COMPLETENESS, "Signing date missing", "Rows without signing date: {value}",
         ["signed_dt"], lambda: c("signed_dt").isNull()),
    _row("qt40", DATES_BALANCES_CASH, "Restructured before signing", "Rows restructured before signing: {value}",
         ["restruct_dt", "signed_dt"], lambda: c("restruct_dt") < c("signed_dt")),
    _row("qt41", DATES_BALANCES_CASH, "Sold before signing", "Rows sold before signing: {value}",
         ["sell_dt", "signed_dt"], lambda: c("sell_dt") < c("signed_dt")),
    _row("qt42", DATES_BALANCES_CASH, "Written off before signing", "Rows written off before signing: {value}",
         ["writeoff_dt", "signed_dt"], lambda: c("writeoff_dt") < c("signed_dt")),
    _row("qt43", PD_RATING, "Regulatory PD out of range", "Rows with regulatory PD outside [0, 1]: {value}",
         ["pd_rwa"], lambda: (c("pd_rwa") > 1) | (c("pd_rwa") < 0)),
    _row("qt44", PD_RATING, "Regulatory PD disagrees with default",
         "Rows whose regulatory PD disagrees with the default flag: {value}",
         ["pd_rwa", "cur_default"], lambda: _default_consistent("pd_rwa", 1)),
    _row("qt45", COMPLETENESS, "Currency missing", "Rows without currency: {value}",
         ["currency"], lambda: c("currency").isNull()),
    _row("qt46", COMPLETENESS, "TTC rating missing", "Rows without TTC rating: {value}",
         ["rating_ttc"], lambda: c("rating_ttc").isNull()),
    _row("qt47", COMPLETENESS, "PIT rating missing", "Rows without PIT rating: {value}",
         ["rating_pit"], lambda: c("rating_pit").isNull()),
    _row("qt48", PD_RATING, "TTC rating disagrees with default",
         "Rows whose TTC rating disagrees with the default flag: {value}",
         ["rating_ttc", "cur_default"], lambda: _default_consistent("rating_ttc", 26)),
    _row("qt49", PD_RATING, "PIT rating disagrees with default",
         "Rows whose PIT rating disagrees with the default flag: {value}",
         ["rating_pit", "cur_default"], lambda: _default_consistent("rating_pit", 26)),
    _row("qt50", DATES_BALANCES_CASH, "Discount rate out of range", "Rows with discount rate out of range: {value}",
         ["disc_rate"], lambda: _as_written_range("disc_rate", 0.0, 0.5)),
    _row("qt51", DELINQUENCY, "One-year default date and flag disagree",
         "Rows where exactly one of the one-year default date and flag is set: {value}",
         ["default_in_1y_dt", "default_in_1y_flag"],
         lambda: c("default_in_1y_dt").isNull() != c("default_in_1y_flag").isNull()),
    _row("qt52", DATES_BALANCES_CASH, "Negative cash flow", "Rows with negative cash flow: {value}",
         ["cash_flow"], lambda: c("cash_flow") < 0),
    _row("qt53", DATES_BALANCES_CASH, "Negative discounted cash flow", "Rows with negative discounted cash flow: {value}",
         ["cash_flow_disc"], lambda: c("cash_flow_disc") < 0),
    Rule("qt54", HISTORY, LAG, "red", "Balance unchanged despite inflow",
         "Rows with the previous balance unchanged despite a positive cash flow: {value}",
         ("agr_cred_id", "report_dt", "eks_src_id", "balance_at_report_dt", "delinq_days", "cash_flow", "cash_flow_disc")),
    Rule("qt55", HISTORY, LAG, "red", "Balance unchanged despite discounted inflow",
         "Rows with the previous balance unchanged despite a positive discounted cash flow: {value}",
         ("agr_cred_id", "report_dt", "eks_src_id", "balance_at_report_dt", "delinq_days", "cash_flow", "cash_flow_disc")),
    Rule("qt56", FRESH, FRESHNESS, "threshold", "Months since build",
         "Months since the panel was built: {value}", ("TABLE_SIGNATURE",)),
    Rule("qt57", FRESH, FRESHNESS, "threshold", "Months since latest report date",
         "Months since the latest report date: {value}", ("report_dt",)),
    Rule("qt58", HISTORY, FLAG_WITHOUT_DEFAULT, "red", "One-year flag without default",
         "Flagged observations with a full following year and no default: {value}",
         ("agr_cred_id", "report_dt", "cur_default", "default_in_1y_flag")),
    Rule("qt59", HISTORY, LAG, "red", "Delinquency grows faster than time",
         "Rows whose days past due grew by more than the days elapsed: {value}",
         ("agr_cred_id", "report_dt", "eks_src_id", "balance_at_report_dt", "delinq_days", "cash_flow", "cash_flow_disc")),
)

# The intended two-sided range checks of the seven rules that can never fire as written.
CORRECTED_RANGE_RULES: tuple[Rule, ...] = tuple(
    _row(f"{rid}_fixed", "corrected", f"{title} (either side)", f"Rows with {what} outside [{lo}, {hi}]: {{value}}",
         [col], (lambda col=col, lo=lo, hi=hi: _range(col, lo, hi)))
    for rid, col, title, what, lo, hi in (
        ("qt11", "lgd_act", "Realised LGD out of range", "realised LGD", 0.0, 1.0),
        ("qt12", "lgd_indefault_act", "In-default LGD out of range", "realised in-default LGD", 0.0, 1.0),
        ("qt17", "lgd_monitoring_longrun", "Long-run LGD out of range", "long-run monitoring LGD", 0.0, 1.0),
        ("qt19", "lgd_monitoring_downturn", "Downturn LGD out of range", "downturn monitoring LGD", 0.0, 1.0),
        ("qt23", "lgd_indefault_downturn", "In-default downturn LGD out of range", "in-default downturn LGD", 0.0, 1.0),
        ("qt26", "ccf_longrun", "Long-run CCF out of range", "long-run CCF", 0.0, 1.0),
        ("qt50", "disc_rate", "Discount rate out of range", "discount rate", 0.0, 0.5),
    ))

RULES_BY_ID = {r.rule_id: r for r in PORTFOLIO_RULES + CORRECTED_RANGE_RULES}


def rules_of_family(family: str) -> tuple[Rule, ...]:
    return tuple(r for r in PORTFOLIO_RULES if r.family == family)


def rules_by_ids(*rule_ids: str) -> tuple[Rule, ...]:
    return tuple(RULES_BY_ID[i] for i in rule_ids)
