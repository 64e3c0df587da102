"""Bounded, deterministic stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from vitalgrid.sources.small_tables import collect_bounded, create_small_table

MAX_LABELS = 1000
_SAMPLING_RESOLUTION = 2**53


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label as ``doc_id``, ``label``, ``weight`` and the full row ``doc``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The ids with the lowest hashes are
    selected, so the sample is independent of partitioning. ``weight`` is the number of labelled rows that each example
    represents.
    """
    spark = docs.sparkSession
    labels = labels.select(col("doc_id").cast("bigint"), "label").dropna()
    label_type = labels.schema["label"].dataType.simpleString()
    totals = collect_bounded(
        labels.groupBy("label").count(), MAX_LABELS, "different labels"
    )

    # Pre-filter each label to a small multiple of the limit, so that no task or sort has to process all of its rows.
    sample_key = (
        pmod(xxhash64("doc_id", "label"), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    with_totals = labels.join(
        broadcast(
            create_small_table(spark, totals, f"label {label_type}, total bigint")
        ),
        "label",
    )
    candidates = with_totals.withColumn("draw", sample_key).where(
        col("draw") * col("total") < 2 * max_per_label + 100
    )
    sample_pdf = (
        candidates.distinct()
        .toArrow()
        .to_pandas()
        .sort_values("draw")
        .groupby("label")
        .head(max_per_label)
    )
    weights = sample_pdf["total"] / sample_pdf.groupby("label")["total"].transform(
        "size"
    )
    rows = zip(sample_pdf["doc_id"], sample_pdf["label"], weights)
    sample = create_small_table(
        spark, rows, f"doc_id bigint, label {label_type}, weight double"
    )

    doc_structs = docs.select(col("doc_id").cast("bigint"), struct("*").alias("doc"))
    return (
        doc_structs.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("doc").alias("doc"))
    )
