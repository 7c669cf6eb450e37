"""How values and firms change over time: versions of the panel, recovery from low returns,
and statements that contradict themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import text
from panelrisk.operators.joins import checked_broadcast
from panelrisk.plans import stages
from panelrisk.plans.statements import PANEL_CELL, panel_cells

LONG_TERM_ASSETS, EQUITY = "long_term_assets", "equity"
BALANCE_INDICATORS = spec.CORE_INDICATORS | {"II. TÀI SẢN DÀI HẠN": LONG_TERM_ASSETS, "II. VỐN CHỦ SỞ HỮU": EQUITY}
TOLERANCE = 0.001


def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each panel value, with the uploads that began and ended it.

    An export counts from its upload on, one without upload time from the start. A later
    export replaces the value wherever it has a cell that isn't blank; repeating the value
    begins no new version.
    """
    files = stages.export_files(spark, folder).select("file_id", "uploaded_at")
    at_upload = panel_cells(spark, folder).join(checked_broadcast(files), "file_id").groupBy(*PANEL_CELL, "uploaded_at").agg(
        text.parse_decimal(F.min_by("value", "order")).alias("value"))
    cell = Window.partitionBy(*PANEL_CELL).orderBy(F.col("uploaded_at").asc_nulls_first())
    first = F.row_number().over(cell) == 1
    begun = at_upload.withColumn("new", first | ~F.col("value").eqNullSafe(F.lag("value").over(cell))).where("new")
    # upload times are UTC whatever the session's zone
    time = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("uploaded_at").cast("timestamp_ntz"))
    return begun.select(*PANEL_CELL, F.row_number().over(cell).alias("version"), "value", time.alias("valid_from"),
                        F.lead(time).over(cell).alias("valid_to"))


def low_return_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Share of firms still below 5% return on sales after so many years there, per exchange and overall.

    A spell begins when a firm falls below after a year above, and ends with a year above
    (recovered) or with the firm's last known year (censored).
    """
    firm = Window.partitionBy("ticker").orderBy("year")
    years = stages.featured(spark, folder).select("ticker", "year", "exchange", F.coalesce(F.col("ros") < spec.LOW_RETURN_CUTOFF, F.lit(False)).alias("low"))
    follows = F.coalesce(F.lag("year").over(firm) == F.col("year") - 1, F.lit(False))
    was_low = F.coalesce(F.lag("low").over(firm), F.lit(False))
    years = years.withColumns({"starts": ~follows | ~was_low, "falls": follows & ~was_low,
                               "goes_on": F.coalesce(F.lead("year").over(firm) == F.col("year") + 1, F.lit(False))}).where("low")
    runs = years.withColumn("run", F.sum(F.col("starts").cast("int")).over(firm)).groupBy("ticker", "run").agg(
        F.count("*").alias("length"), F.min_by("exchange", "year").alias("exchange"), F.min_by("falls", "year").alias("falls"),
        F.max_by("goes_on", "year").alias("recovered"))
    groups = F.explode(F.array("exchange", F.lit(None))).alias("exchange")
    ends = runs.where("falls").select(groups, "length", "recovered").groupBy("exchange", "length").agg(
        F.count_if("recovered").alias("recovered"), F.count_if(~F.col("recovered")).alias("censored"))
    grid = ends.groupBy("exchange").agg(F.max("length").alias("longest")).select(
        F.col("exchange").alias("group"), F.explode(F.sequence(F.lit(1).cast("long"), "longest")).alias("years"))
    rows = grid.join(ends, F.col("group").eqNullSafe(F.col("exchange")) & (F.col("years") == F.col("length")), "left").select(
        F.col("group").alias("exchange"), F.col("years").cast("int").alias("years"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recovered", "censored")])
    # a few rows per exchange from here on
    longer = Window.partitionBy("exchange").orderBy(F.col("years").desc())
    shorter = Window.partitionBy("exchange").orderBy("years")
    rows = rows.withColumn("at_risk", F.sum(F.col("recovered") + F.col("censored")).over(longer))
    return rows.select("exchange", "years", "at_risk", "recovered", "censored",
                       F.product(1 - F.col("recovered") / F.col("at_risk")).over(shorter).alias("still_low"))


def accounting_identity_audit(spark: SparkSession, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Firm-years whose amounts break a balance-sheet identity by more than ``tolerance`` of its right side.

    ``mixed`` tells whether the amounts come from several exports or scopes, so that merging them may be at fault.
    """
    source = F.min_by(F.struct(text.parse_decimal(F.col("value")).alias("value"), "file_id", "scope"), "order")
    names = list(BALANCE_INDICATORS.values())
    chosen = panel_cells(spark, folder, BALANCE_INDICATORS).groupBy(*PANEL_CELL).agg(source.alias("cell"))
    panel = chosen.groupBy("ticker", "exchange", "year").agg(*[F.max(F.when(F.col("indicator") == n, F.col("cell"))).alias(n) for n in names])
    exact, at_most = (lambda gap: F.abs(gap)), (lambda gap: gap)
    rules = [("assets_sum", ["current_assets", LONG_TERM_ASSETS], "total_assets", exact), ("funding_sum", ["total_liabilities", EQUITY], "total_assets", exact),
             ("current_assets", ["current_assets"], "total_assets", at_most), ("current_liabilities", ["current_liabilities"], "total_liabilities", at_most)]
    checks = []
    for name, parts, whole, excess in rules:
        left, right = sum((F.col(f"{p}.value") for p in parts[1:]), F.col(f"{parts[0]}.value")), F.col(f"{whole}.value")
        sources = F.array_distinct(F.array(*[F.struct(f"{c}.file_id", f"{c}.scope") for c in (*parts, whole)]))
        broken = excess(left - right) > tolerance * F.abs(right)
        checks.append(F.when(broken, F.struct(F.lit(name).alias("rule"), left.alias("left_side"), right.alias("right_side"), (left - right).alias("gap"),
                                              (F.size(sources) > 1).alias("mixed"))))
    return panel.select("ticker", "exchange", "year", F.explode(F.array_compact(F.array(*checks))).alias("check")).select("ticker", "exchange", "year", "check.*")
