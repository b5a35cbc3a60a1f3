"""The nine advertising KPIs as aggregate expressions.

Two rule sets exist. "sql" is the named report: valid and ad requests are
counted, a win needs a non-zero payment and money covers every billable win.
"core" is the row-by-row vector: its first branch catches every request, so
slots 1 and 2 stay 0, a win needs a non-zero order id and money covers only
those wins. Both are kept because published numbers depend on each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numbers import amount, flag

KPI_NAMES: list[str] = [
    "firstnum", "isnum", "truenum", "shownum", "clicknum", "bidnum", "winnum", "winprice", "adpay",
]
COUNT_KPIS = KPI_NAMES[:7]
MONEY_KPIS = KPI_NAMES[7:]
RULE_SETS = ("sql", "core")


def _inputs() -> dict[str, Column]:
    return {
        "rm": flag("requestmode"), "pn": flag("processnode"), "eff": flag("iseffective"),
        "bill": flag("isbilling"), "bid": flag("isbid"), "win": flag("iswin"),
        "order": flag("adorderid"), "price": amount("winprice"), "pay": amount("adpayment"),
    }


def _money(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0.0))) / F.lit(1000.0)


def kpi_aggregates(rules: str = "sql") -> dict[str, Column]:
    """Aggregate expression per KPI name under one rule set."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, got {rules!r}")
    x = _inputs()
    billable = (x["eff"] == 1) & (x["bill"] == 1)
    request = x["rm"] == 1
    out = {"firstnum": F.count_if(request)}
    if rules == "sql":
        out["isnum"] = F.count_if(request & (x["pn"] >= 2))
        out["truenum"] = F.count_if(request & (x["pn"] == 3))
    else:
        out["isnum"] = F.count_if(F.lit(False))
        out["truenum"] = F.count_if(F.lit(False))
    out["shownum"] = F.count_if((x["rm"] == 2) & (x["eff"] == 1))
    out["clicknum"] = F.count_if((x["rm"] == 3) & (x["eff"] == 1))
    bids = billable & (x["bid"] == 1)
    out["bidnum"] = F.count_if(bids)
    if rules == "sql":
        out["winnum"] = F.count_if(bids & (x["win"] == 1) & (x["pay"] != 0))
        paid = billable & (x["win"] == 1)
    else:
        paid = bids & (x["win"] == 1) & (x["order"] != 0)
        out["winnum"] = F.count_if(paid)
    out["winprice"] = _money(paid, x["price"])
    out["adpay"] = _money(paid, x["pay"])
    return out


def named_kpi_columns(rules: str = "sql", prefix: str = "") -> list[Column]:
    return [c.alias(prefix + n) for n, c in kpi_aggregates(rules).items()]


def kpi_vector(prefix: str = "") -> Column:
    """array<double> of the nine KPI columns named prefix + KPI name."""
    return F.array(*[F.col(prefix + n).cast("double") for n in KPI_NAMES])
