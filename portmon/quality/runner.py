"""Evaluate data-quality rules as a handful of set-based Spark plans.

Instead of one job per rule, rules are grouped by how they are computed:

* row rules and the two freshness rules: one global aggregate over one scan
  (``count_if`` per predicate, ``max`` of the dates);
* duplicate keys, the previous-row rules and the two default-history rules
  share one shuffle of the panel by (loan, report date): a window orders each
  (loan, date) group, one aggregate per group keeps counts plus the group's
  first and last row (the cells are written once to the shared folder and
  read by every rule), a small window over those groups links each group to the loan's
  previous one, and a month-offset equi-join of the groups (loan, month + k
  for k = 0..12) pairs observations with the next twelve months, so no
  per-row pairs are built;
* loans with too many realised LGD/CCF values: one grouped aggregate.

Every plan pre-aggregates before it shuffles where the rule allows it, and no
group is ever collected into one task. A rule
whose input columns are missing is reported with status ``skipped`` and no
value instead of failing the suite.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from portmon.functions import dates as dt
from portmon.functions.traffic import color_of
from portmon.operators.aggregates import count_where
from portmon.quality import rules as R
from portmon.quality.previous_row import previous_row_hits
from portmon.session import materialise

DEFAULT_AS_OF = "2025-03-01 00:00:00"
SECONDS_PER_MONTH = 2628288

RESULT_SCHEMA = StructType([
    StructField("rule_id", StringType()),
    StructField("value", DoubleType()),
])



def _value_rows(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of per-rule values into (rule_id, value) rows."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in value_cols])
    return wide.unpivot([], list(value_cols), "rule_id", "value")


def _row_and_freshness(panel: DataFrame, row_rules: Sequence[R.Rule], fresh: Sequence[R.Rule],
                       as_of: str) -> DataFrame | None:
    aggs: list[Column] = [count_where(r.predicate()).alias(r.rule_id) for r in row_rules]
    fresh_ids = {r.rule_id for r in fresh}
    if "qt56" in fresh_ids:
        aggs.append(F.max(dt.first_date_in_text("TABLE_SIGNATURE")).alias("_built"))
    if "qt57" in fresh_ids:
        aggs.append(F.max(dt.iso_date("report_dt")).alias("_latest"))
    if not aggs:
        return None
    one_row = panel.agg(*aggs)
    as_of_ts = F.to_timestamp(F.lit(as_of))

    def months_since(date_col: str) -> Column:
        seconds = F.unix_timestamp(as_of_ts) - F.unix_timestamp(F.col(date_col).cast("timestamp"))
        return F.bround(seconds / F.lit(SECONDS_PER_MONTH), 2)

    if "qt56" in fresh_ids:
        one_row = one_row.withColumn("qt56", months_since("_built"))
    if "qt57" in fresh_ids:
        one_row = one_row.withColumn("qt57", months_since("_latest"))
    cols = [r.rule_id for r in row_rules] + [r.rule_id for r in fresh]
    return _value_rows(one_row, cols)


#: Months in a block: cells up to a year apart are at most one block apart.
YEAR_BLOCK = 13


def history_cells(panel: DataFrame) -> DataFrame:
    """One row per (loan, report date) cell with the counts the history rules need.

    A plain grouped aggregate: partial counts are combined in every task
    before the shuffle, so a hot loan or the pooled NULL-id rows arrive as
    a few pre-aggregated rows per task.
    """
    return (panel
            .groupBy("agr_cred_id", "report_dt")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 count_where((F.col("cur_default") == 0) & (F.col("default_in_1y_flag") == 0)).alias("n_perf_flag0"),
                 count_where(F.col("cur_default") == 1).alias("n_default"),
                 count_where(F.col("default_in_1y_flag") == 1).alias("n_flag1"),
                 F.count("cur_default").alias("n_default_known"),
                 F.max("cur_default").alias("max_default")))


def _duplicate_keys(cells: DataFrame) -> DataFrame:
    return cells.agg(count_where(F.col("n_rows") > 1).alias("qt5"))


def _dated_cells(cells: DataFrame) -> DataFrame:
    return (cells
            .where(F.col("agr_cred_id").isNotNull() & dt.is_iso_date("report_dt"))
            .withColumn("_date", dt.iso_date("report_dt"))
            .withColumn("_mi", dt.month_index("_date")))


def following_year_pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Link each earlier cell with the same loan's later cells 0 < months <= 12 ahead.

    Two dates more than 0 and at most 12 months apart lie in the same block of 13
    months or in neighbouring ones. Later cells go to their own block, earlier ones
    to theirs and the next, and the exact distance is checked after the join on
    (loan, block). Both inputs are dated cells (see ``_dated_cells``).
    """
    block = F.floor(F.col("_mi") / YEAR_BLOCK)
    a = earlier.select("agr_cred_id", *[F.col(c).alias(f"a_{c}") for c in earlier.columns if c not in ("agr_cred_id", "_mi")],
                       F.explode(F.array(block, block + 1)).alias("_block"))
    b = later.select("agr_cred_id", block.alias("_block"), *[F.col(c).alias(f"b_{c}") for c in later.columns
                                                             if c not in ("agr_cred_id", "_mi")])
    gap = dt.months_between(F.col("b__date"), F.col("a__date"))
    return a.join(b, on=["agr_cred_id", "_block"], how="inner").where((gap > 0) & (gap <= 12))


def _default_history_rules(cells: DataFrame, ids: set[str]) -> list[DataFrame]:
    """qt3 links performing zero-flag cells to defaulted cells; qt58 links
    flagged cells to every later cell. Each join keeps only the cells that can
    contribute to its rule."""
    dated = _dated_cells(cells)
    out = []
    if "qt3" in ids:
        pairs = following_year_pairs(
            dated.where(F.col("n_perf_flag0") > 0).select("agr_cred_id", "_mi", "_date", "n_perf_flag0"),
            dated.where(F.col("n_default") > 0).select("agr_cred_id", "_mi", "_date", "n_default"))
        out.append(pairs.agg(F.coalesce(F.sum(F.col("a_n_perf_flag0") * F.col("b_n_default")), F.lit(0))
                             .alias("qt3")))
    if "qt58" in ids:
        pairs = following_year_pairs(
            dated.where(F.col("n_flag1") > 0).select("agr_cred_id", "_mi", "_date", "report_dt", "n_flag1"),
            dated.select("agr_cred_id", "_mi", "_date", "n_default_known", "max_default"))
        per_obs = (pairs.groupBy("agr_cred_id", "a_report_dt")
                   .agg(F.max("a_n_flag1").alias("n_obs"),
                        F.sum("b_n_default_known").alias("known"),
                        F.max("b_max_default").alias("worst")))
        out.append(per_obs.agg(count_where((F.col("n_obs") * F.col("known") > 11)
                                           & (F.col("worst") == 0)).alias("qt58")))
    return out


def _group_count_rules(panel: DataFrame, ids: set[str]) -> DataFrame:
    grouped = panel.groupBy("agr_cred_id", "default_in_1y_dt").agg(
        F.count("lgd_act").alias("n_lgd"), F.count("ccf_act").alias("n_ccf"))
    aggs = []
    if "qt8" in ids:
        aggs.append(count_where(F.col("n_lgd") > 12).alias("qt8"))
    if "qt14" in ids:
        aggs.append(count_where(F.col("n_ccf") > 12).alias("qt14"))
    return grouped.agg(*aggs)


def rule_values(panel: DataFrame, rules: Iterable[R.Rule], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """(rule_id, value) for every computable rule in ``rules``."""
    rules = list(rules)
    kinds: dict[str, list[R.Rule]] = {}
    for r in rules:
        kinds.setdefault(r.kind, []).append(r)
    parts: list[DataFrame] = []
    head = _row_and_freshness(panel, kinds.get(R.ROW, []), kinds.get(R.FRESHNESS, []), as_of)
    if head is not None:
        parts.append(head)
    if R.LAG in kinds:
        lag_ids = sorted(r.rule_id for r in kinds[R.LAG])
        parts.append(_value_rows(previous_row_hits(panel).select(*lag_ids), lag_ids))
    if any(k in kinds for k in (R.DUPLICATE_KEYS, R.DEFAULT_PAIRS, R.FLAG_WITHOUT_DEFAULT)):
        # Several rules read the cells. They are written once as a Parquet table
        # in the shared folder, so the panel is scanned and shuffled a single
        # time and every rule reads only the columns it needs.
        cells = materialise(history_cells(panel), "dq-cells")
        if R.DUPLICATE_KEYS in kinds:
            parts.append(_value_rows(_duplicate_keys(cells), ["qt5"]))
        pair_ids = {r.rule_id for r in kinds.get(R.DEFAULT_PAIRS, []) + kinds.get(R.FLAG_WITHOUT_DEFAULT, [])}
        for frame in _default_history_rules(cells, pair_ids):
            parts.append(_value_rows(frame, frame.columns))
    if R.GROUP_COUNT in kinds:
        group_ids = {r.rule_id for r in kinds[R.GROUP_COUNT]}
        parts.append(_value_rows(_group_count_rules(panel, group_ids), sorted(group_ids)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_rules(panel: DataFrame, rules: Iterable[R.Rule], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Evaluate ``rules`` on ``panel``.

    Columns: rule_id, name, description, value, color, status ('ok' or
    'skipped' when an input column is missing; skipped rules have no value
    and no colour).
    """
    rules = list(rules)
    available = set(panel.columns)
    runnable = [r for r in rules if set(r.columns) <= available]
    spark = panel.sparkSession
    catalogue = spark.createDataFrame(
        [(r.rule_id, r.name, r.text, r.severity, i, set(r.columns) <= available) for i, r in enumerate(rules)],
        "rule_id string, name string, text string, severity string, position int, runnable boolean")
    if runnable:
        values = rule_values(panel, runnable, as_of)
    else:
        values = spark.createDataFrame([], RESULT_SCHEMA)
    # At most one value per catalogue rule: a bounded side, safe to broadcast.
    joined = catalogue.join(F.broadcast(values), on="rule_id", how="left")
    value = F.col("value")
    shown = F.when(value == F.floor(value), value.cast("bigint").cast("string")).otherwise(
        F.format_number(value, 2))
    color = F.lit(None).cast("string")
    for severity in ("red", "yellow", "threshold"):
        color = F.when(F.col("severity") == severity, color_of(severity, value)).otherwise(color)
    return (joined
            .select("rule_id", "name",
                    F.when(F.col("runnable"), F.replace(F.col("text"), F.lit("{value}"), shown)).alias("description"),
                    "value",
                    F.when(F.col("runnable"), color).alias("color"),
                    F.when(F.col("runnable"), F.lit("ok")).otherwise(F.lit("skipped")).alias("status"),
                    "position")
            .orderBy("position")
            .drop("position"))


def results(panel: DataFrame, rules: Iterable[R.Rule], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """(rule_id, value, color) of the computable rules, in catalogue order."""
    return (run_rules(panel, rules, as_of)
            .where(F.col("status") == "ok")
            .select("rule_id", "value", "color"))


def rule_hits_by_loan(panel: DataFrame, rules: Iterable[R.Rule] = R.PORTFOLIO_RULES) -> DataFrame:
    """Per loan with a row that breaks a row rule: its rows, the breaking ones, and how many different rules they break.

    Rows without a loan id count as one loan.
    """
    broken = {r.rule_id: F.coalesce(r.predicate(), F.lit(False)) for r in rules
              if r.kind == R.ROW and set(r.columns) <= set(panel.columns)}
    per_loan = panel.groupBy("agr_cred_id").agg(
        F.count("*").alias("rows"), F.count_if(F.greatest(*broken.values())).alias("bad_rows"),
        *[F.max(hit).alias(rule_id) for rule_id, hit in broken.items()])
    return (per_loan.where(F.col("bad_rows") > 0)
            .select("agr_cred_id", "rows", "bad_rows",
                    sum((F.col(rule_id).cast("bigint") for rule_id in broken), F.lit(0)).cast("bigint").alias("rules_broken")))


def rule_hits(panel: DataFrame, rules: Iterable[R.Rule] = R.PORTFOLIO_RULES) -> DataFrame:
    """Every panel row that breaks at least one row rule, with the rules it breaks.

    Adds ``violated_rules`` (array of rule ids) to the row's own columns; meant
    for review or for routing rows to a quarantine table.
    """
    row_rules = [r for r in rules if r.kind == R.ROW and set(r.columns) <= set(panel.columns)]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(r.predicate(), F.lit(False)), F.lit(r.rule_id))
                                      for r in row_rules]))
    return (panel
            .withColumn("violated_rules", flags)
            .where(F.size("violated_rules") > 0))
