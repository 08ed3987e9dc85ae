"""The standing business questions, answered from a finished rebuild."""

from __future__ import annotations

from provender.analyses import concentration, profitability, reliability, trends, unsold
from provender.plans.outputs import OutputFolder
from provender.sources.csv_files import write_csv
from provender.sources.tables import Sources
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import run_concurrently, stage_to_parquet

# The analyses, under the table that each of them reads.
FINDINGS = {
    "purchases": (
        concentration.spend_concentration,
        concentration.abc_tiers,
        reliability.lead_time_variance_ranking,
        reliability.negative_lead_lines,
        trends.monthly_purchase_trend,
    ),
    "store_sales": (trends.seasonal_index, trends.quarterly_uplift),
    "vendor_lead_time": (reliability.lead_time_overview,),
    "vendor_summary": (
        profitability.vendor_profit_ranking,
        profitability.loss_making_skus,
        profitability.margin_quartiles,
        profitability.portfolio_margin,
        profitability.top_profit_skus,
        unsold.unsold_by_vendor,
        unsold.unsold_skus,
        unsold.low_sell_through_vendors,
        unsold.stalled_vendors,
    ),
}


def publish_findings(sources: Sources, output_dir: str) -> list[str]:
    """Write each finding as CSV under ``<output_dir>/findings``, and list their folders.

    Margins, unsold stock and lead times come from the published outputs, so they agree with what
    the dashboard shows and cost no second pass over the sale lines.
    """
    outputs = OutputFolder(sources.spark, output_dir)
    tables = {
        "purchases": sources.purchases,
        "store_sales": sources.sales,
        "vendor_lead_time": outputs.read("vendor_lead_time"),
        "vendor_summary": stage_to_parquet(outputs.read("vendor_summary"), "summary"),
    }
    inputs = {
        analysis: tables[name] for name, group in FINDINGS.items() for analysis in group
    }

    def publish(analysis) -> str:
        folder = join(output_dir, "findings", analysis.__name__)
        write_csv(analysis(inputs[analysis]), folder)
        return folder

    return run_concurrently(sources.spark, publish, inputs)
