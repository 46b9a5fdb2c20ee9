"""Export campaign audiences for marketing tools."""

from pyspark.sql import DataFrame

from patronage.operators.frames import union_all
from patronage.plans import customers
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize
from patronage.sources.tables import store


def export_campaigns(rfm_df: DataFrame, output_dir: str) -> DataFrame:
    """Write per-campaign CSV contact lists and a separate control group table; return the union."""
    audiences = materialize(customers.campaign_audiences(rfm_df))
    contacts = audiences.where("NOT is_control")
    controls = audiences.where("is_control")
    writes = {
        "contacts": lambda: store(
            contacts, f"{output_dir}/contacts", "csv", ["campaign"]
        ),
        "controls": lambda: store(controls, f"{output_dir}/control_groups"),
    }
    return union_all(run_concurrently(rfm_df.sparkSession, writes).values())
