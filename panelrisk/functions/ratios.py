"""Financial ratios, the next-year label and the Altman Z-score proxy as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk import spec


def ratio(num: Column, den: Column) -> Column:
    """num / den, null for a zero or missing divisor (never an error, never infinity)."""
    return F.when(den != 0, F.try_divide(num, den))


def financial_ratios(current_assets: str = "current_assets", current_liabilities: str = "current_liabilities",
                     total_liabilities: str = "total_liabilities", net_revenue: str = "net_revenue",
                     pretax_profit: str = "pretax_profit", total_assets: str = "total_assets") -> dict[str, Column]:
    """The five model features from the statement columns.

    cr = current assets / current liabilities, ros = pre-tax profit / revenue,
    ds = total liabilities / revenue, tat = revenue / total assets,
    size = ln(total assets) for positive assets.
    """
    ta = F.col(total_assets)
    return {
        "cr": ratio(F.col(current_assets), F.col(current_liabilities)),
        "ros": ratio(F.col(pretax_profit), F.col(net_revenue)),
        "ds": ratio(F.col(total_liabilities), F.col(net_revenue)),
        "tat": ratio(F.col(net_revenue), ta),
        "size": F.when(ta > 0, F.ln(ta)),
    }


def low_return_label(ros_next: Column, cutoff: float = spec.LOW_RETURN_CUTOFF) -> Column:
    """1 when next year's return on sales is below the cutoff, 0 when at or above, else null."""
    return F.when(ros_next < cutoff, F.lit(1)).when(ros_next >= cutoff, F.lit(0)).cast("int")


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping null as null (greatest/least alone would skip the null)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def altman_components(cr: Column, ros: Column, ds: Column, tat: Column) -> dict[str, Column]:
    """Altman Z proxy from the four ratios.

    With L = max(ds * tat, 1e-6) standing in for liabilities over assets:
    working capital 1.2 (cr - 1) L, earnings 3.3 ros tat, equity
    0.6 clip((1 - L) / L, -10, 10) and sales tat; z is their sum.
    """
    lev = F.greatest(ds * tat, F.lit(1e-6))
    wc = F.lit(1.2) * (cr - F.lit(1.0)) * lev
    ebit = F.lit(3.3) * ros * tat
    eq = F.lit(0.6) * clip((F.lit(1.0) - lev) / lev, -10.0, 10.0)
    sales = tat
    return {"wc_proxy": wc, "ebit_proxy": ebit, "equity_proxy": eq, "sales_to_assets": sales,
            "z": wc + ebit + eq + sales}


def altman_risk_score(z: Column, cutoff: float = spec.ALTMAN_CUTOFF) -> Column:
    """Risk probability 1 / (1 + exp(clip(z - cutoff, -50, 50))); 0.5 exactly at the cutoff."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(clip(z - F.lit(cutoff), -50.0, 50.0)))
