"""Expose the warehouse as SQL views for ad hoc queries and BI tools."""

from tillhouse.plans.mart import (
    MART,
    MART_COLUMNS,
    get_calendar,
    get_current_mart,
    denormalise_facts,
)
from tillhouse.plans.normalised import filter_lookup_by_kind
from tillhouse.schemas import LOOKUP_KINDS, TABLE_SCHEMAS
from tillhouse.sources.tables import TableSource


def register_views(tables: TableSource) -> list[str]:
    """Register a temporary view of each table's current snapshot and return the view names.

    Each lookup kind also gets its own view, such as nds_city(id, city). If fact_sales exists, dim_calendar,
    the denormalised fact_sales_w and fact_sales_mart are registered too, whether or not they are materialised.
    """
    views = {name: tables.read(name) for name in TABLE_SCHEMAS if tables.has(name)}
    if "nds_lookup" in views:
        for kind in LOOKUP_KINDS:
            views[f"nds_{kind}"] = filter_lookup_by_kind(
                views["nds_lookup"], kind
            ).selectExpr("id", f"value AS {kind}")
    if "fact_sales" in views:
        views["dim_calendar"] = get_calendar(tables)
        views["fact_sales_w"] = denormalise_facts(views["fact_sales"], tables).select(
            *MART_COLUMNS
        )
        views[MART] = get_current_mart(tables).select(*MART_COLUMNS)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
