"""Trade statistics by market segment, computed from the ingested archives.

A trade file is a `.csv` member of an archive. After its header, each line is one shipment: tariff
heading, port, kilos and amount, separated by semicolons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.operators.archives import read_member_lines

SHIPMENT_SCHEMA = "heading string, port string, kilos bigint, amount decimal(18, 2)"
# The first two digits of a heading identify its tariff chapter.
SEGMENT_DIGITS = 2


def parse_shipments(objects: DataFrame) -> DataFrame:
    """Parse the trade files in valid archives, keeping each line's location and file `sha256`.

    Lines that don't match the schema are retained, with their raw text in `malformed`.
    """
    lines = read_member_lines(objects, "lake_path", ".csv")
    options = {"sep": ";", "escape": '"', "columnNameOfCorruptRecord": "malformed"}
    fields = F.from_csv("line", f"{SHIPMENT_SCHEMA}, malformed string", options)
    # Unlike `fields.*`, `inline_outer` prevents the optimizer from pruning unused CSV columns,
    # which would make `malformed` depend on the query.
    return (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .select("*", F.inline_outer(F.array(fields)))
        .drop("line")
    )


def market_segments(shipments: DataFrame, digits: int = SEGMENT_DIGITS) -> DataFrame:
    """Compute each segment's volume, price, leading port and port concentration.

    `concentration` is the Herfindahl index of the ports' amounts. A file stored under several lake
    keys is counted once; its copies are deduplicated after per-file aggregation.
    """
    valid_shipments = shipments.where(F.col("malformed").isNull()).dropna(
        subset=["heading", "port"]
    )
    file_aggs = {
        "n_shipments": F.count("*"),
        "kilos": F.sum("kilos"),
        "amount": F.sum("amount"),
    }
    rollup_aggs = [F.sum(name).alias(name) for name in file_aggs]
    segment = F.substring("heading", 1, digits).alias("segment")
    port_totals = (
        valid_shipments.groupBy("lake_path", "member_no", "sha256", segment, "port")
        .agg(*(expr.alias(name) for name, expr in file_aggs.items()))
        .drop("lake_path", "member_no")
        .distinct()
        .groupBy("segment", "port")
        .agg(*rollup_aggs)
    )
    amount = F.col("amount").cast("double")
    return (
        port_totals.groupBy("segment")
        .agg(
            *rollup_aggs,
            F.min_by("port", F.struct(-F.zeroifnull("amount"), "port")).alias(
                "leading_port"
            ),
            F.try_divide(F.max(amount), F.sum(amount)).alias("leading_share"),
            F.try_divide(F.sum(amount**2), F.sum(amount) ** 2).alias("concentration"),
        )
        .withColumns(
            {"amount": amount, "price_per_kilo": F.try_divide(amount, "kilos")}
        )
    )
